-- uses: type_observations
SELECT
    canonical_metric,
    regexp_replace(value_raw, '[0-9]+', '9', 'g') AS shape,
    unit,
    value_num IS NOT NULL AS is_readable,
    count(*) AS n_rows,
    count(DISTINCT source_file) AS n_files,
    min(value_raw) AS example_value
FROM type_observations
WHERE canonical_metric IS NOT NULL AND value_raw IS NOT NULL
GROUP BY ALL
