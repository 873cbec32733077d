-- uses: stage_observations
SELECT DISTINCT ON (canonical_company, period, canonical_metric) *
FROM (
    SELECT
        canonical_company, period, canonical_metric,
        min(loaded_at) OVER so_far AS first_seen_at,
        loaded_at AS conflict_at,
        min(value_num) OVER so_far AS low_value,
        max(value_num) OVER so_far AS high_value
    FROM stage_observations
    WINDOW so_far AS (PARTITION BY canonical_company, period, canonical_metric ORDER BY loaded_at)
)
WHERE low_value <> high_value
ORDER BY conflict_at
