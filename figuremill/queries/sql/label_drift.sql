-- uses: snapshot_fact
SELECT
    canonical_company, period, canonical_metric,
    lag(period) OVER series AS previous_period,
    lag(reported_label) OVER series AS old_label,
    reported_label AS new_label
FROM (
    SELECT *, lower(trim(regexp_replace(reported_label, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')) AS label_norm
    FROM snapshot_fact
    WHERE provenance = 'own_report' AND reported_label IS NOT NULL
)
WINDOW series AS (PARTITION BY canonical_company, canonical_metric ORDER BY period_sort)
QUALIFY label_norm <> lag(label_norm) OVER series
