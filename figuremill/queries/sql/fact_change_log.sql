-- uses: ordered_observations
WITH sources AS (
    SELECT *, if(source_file IN (SELECT source_file FROM raw_extractions), '-infinity', loaded_at) AS known_since
    FROM ordered_observations
),
steps AS (
    SELECT
        delivered_at, canonical_company, period, canonical_metric,
        arg_min(value_num, precedence) FILTER (known_since < delivered_at) AS old_value,
        arg_min(value_num, precedence) AS new_value,
        arg_min(source_file, precedence) FILTER (known_since < delivered_at) AS old_source_file,
        arg_min(source_file, precedence) AS new_source_file,
        nullif(count(*) FILTER (known_since < delivered_at), 0) AS old_n_sources,
        count(*) AS new_n_sources
    FROM (
        SELECT DISTINCT known_since AS delivered_at, canonical_company, period, canonical_metric
        FROM sources
        WHERE isfinite(known_since)
    )
    JOIN sources USING (canonical_company, period, canonical_metric)
    WHERE known_since <= delivered_at
    GROUP BY ALL
)
SELECT
    delivered_at, canonical_company, period, canonical_metric,
    CASE WHEN old_value IS NULL THEN 'insert' WHEN old_value <> new_value THEN 'value_changed'
         ELSE 'evidence_added' END AS change_type,
    old_value, new_value, old_source_file, new_source_file, old_n_sources, new_n_sources
FROM steps
