-- uses: ordered_observations, snapshot_fact
WITH unmapped AS (
    SELECT
        reported_company AS canonical_company, period, canonical_metric,
        arg_min(value_num, precedence) AS old_value,
        arg_min(source_file, precedence) AS old_source_file,
        count(*) AS old_n_sources
    FROM ordered_observations
    GROUP BY 1, 2, 3
)
SELECT
    canonical_company, period, canonical_metric,
    CASE WHEN n_sources IS NULL THEN 'delete' WHEN old_n_sources IS NULL THEN 'insert' ELSE 'update' END
        AS change_type,
    old_value, value_num AS new_value,
    old_source_file, source_file AS new_source_file,
    old_n_sources, n_sources AS new_n_sources
FROM unmapped FULL JOIN snapshot_fact USING (canonical_company, period, canonical_metric)
WHERE (old_value, old_source_file, old_n_sources) IS DISTINCT FROM (value_num, source_file, n_sources)
