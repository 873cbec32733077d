-- uses: stage_observations
SELECT
    canonical_company, period, canonical_metric,
    count(*) FILTER (loaded_at > built_through) AS n_new,
    count(*) AS n_total,
    if(n_new = n_total, 'insert', 'replace') AS merge_action,
    built_through
FROM (
    SELECT *, coalesce(max(if(loaded_at < '2026-01-01', loaded_at, NULL)) OVER (), '1900-01-01') AS built_through
    FROM stage_observations
)
GROUP BY canonical_company, period, canonical_metric, built_through
HAVING n_new > 0
