-- uses: comparable_facts
SELECT
    period,
    coalesce(currency, 'unknown') AS currency,
    count(DISTINCT canonical_company) AS n_companies,
    count(*) AS n_facts,
    count(*) FILTER (verification = 'none') AS n_unverified,
    sum(value_num) FILTER (canonical_metric = 'recognized_revenue') AS revenue_m,
    sum(value_num) FILTER (canonical_metric = 'arr') AS arr_m,
    sum(value_num) FILTER (canonical_metric = 'cash_balance') AS cash_m,
    sum(value_num) FILTER (canonical_metric = 'headcount') AS headcount
FROM comparable_facts
GROUP BY 1, 2
