WITH both_sides AS (
    SELECT * EXCLUDE (loaded_at), true AS is_stored
    FROM raw_extractions SEMI JOIN incoming_extractions USING (source_file)
    UNION ALL
    SELECT * EXCLUDE (delivered_at), false
    FROM incoming_extractions SEMI JOIN raw_extractions USING (source_file)
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
)
SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_delivered
FROM both_sides
GROUP BY ALL
HAVING n_stored <> n_delivered
