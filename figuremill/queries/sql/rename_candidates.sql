-- uses: snapshot_fact
WITH matches AS (
    SELECT own.canonical_company AS old_company, repeated.canonical_company AS new_company, period, period_sort
    FROM snapshot_fact AS own JOIN snapshot_fact AS repeated USING (period, period_sort, canonical_metric, value_num)
    WHERE own.provenance = 'own_report' AND repeated.provenance = 'prior_column' AND old_company <> new_company
        AND canonical_metric IN ('recognized_revenue', 'gross_margin', 'cash_balance', 'headcount')
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT old_company, new_company, count(*) AS n_periods, arg_max(period, period_sort) AS last_period
FROM matches
GROUP BY ALL
