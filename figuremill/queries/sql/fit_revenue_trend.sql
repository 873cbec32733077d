-- uses: comparable_facts
SELECT
    canonical_company,
    n_quarters,
    exp(slope) AS growth_factor,
    'Q' || (next_no % 4 + 1) || ' ' || (next_no // 4) AS next_period,
    exp(intercept + slope * next_no) AS expected_revenue_m
FROM (
    SELECT
        canonical_company,
        count(*) AS n_quarters,
        regr_slope(ln(value_num), quarter_no) AS slope,
        regr_intercept(ln(value_num), quarter_no) AS intercept,
        max(quarter_no) + 1 AS next_no
    FROM comparable_facts
    WHERE canonical_metric = 'recognized_revenue' AND value_num > 0
    GROUP BY ALL
)
WHERE n_quarters >= 4
