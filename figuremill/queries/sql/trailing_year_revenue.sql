-- uses: comparable_facts
SELECT
    canonical_company,
    fact.period,
    fact.value_num AS revenue_m,
    count(*) AS n_quarters,
    if(count(*) = 4, sum(earlier.value_num), NULL) AS trailing_revenue_m
FROM comparable_facts AS fact JOIN comparable_facts AS earlier USING (canonical_company, canonical_metric)
WHERE canonical_metric = 'recognized_revenue' AND fact.quarter_no - earlier.quarter_no BETWEEN 0 AND 3
GROUP BY ALL
