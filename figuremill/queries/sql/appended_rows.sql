SELECT * EXCLUDE (delivered_at), delivered_at AS loaded_at
FROM incoming_extractions ANTI JOIN raw_extractions USING (source_file)
QUALIFY delivered_at = min(delivered_at) OVER (PARTITION BY source_file)
