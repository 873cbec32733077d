-- uses: snapshot_fact
SELECT
    canonical_company,
    period,
    lag(period) OVER in_time AS previous_period,
    lag(new_currency) OVER in_time AS old_currency,
    new_currency
FROM (
    SELECT canonical_company, period, period_sort, max(upper(currency)) AS new_currency
    FROM snapshot_fact
    WHERE provenance = 'own_report' AND upper(currency) <> 'UNKNOWN'
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY canonical_company ORDER BY period_sort)
QUALIFY old_currency <> new_currency
