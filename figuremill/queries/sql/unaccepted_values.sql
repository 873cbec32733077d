-- uses: tracked_metrics
SELECT column_name, bad_value, count(*) AS n_rows, count(DISTINCT source_file) AS n_files, min(loaded_at) AS first_loaded_at
FROM (
    SELECT 'canonical_metric' AS column_name, canonical_metric AS bad_value, *
    FROM raw_extractions WHERE canonical_metric NOT IN (FROM tracked_metrics)
    UNION ALL
    SELECT 'verification', verification, *
    FROM raw_extractions WHERE verification NOT IN ('pair', 'value_only', 'none')
)
GROUP BY ALL
