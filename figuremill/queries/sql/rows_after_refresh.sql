SELECT * FROM raw_extractions ANTI JOIN incoming_extractions USING (source_file)
UNION ALL
SELECT * FROM incoming_extractions QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
