-- uses: comparable_facts
SELECT
    canonical_company, period, canonical_metric, value_num, previous_value, year_ago_value,
    (value_num - previous_value) / nullif(abs(previous_value), 0) AS qoq_growth,
    (value_num - year_ago_value) / nullif(abs(year_ago_value), 0) AS yoy_growth
FROM comparable_facts
NATURAL LEFT JOIN (
    SELECT canonical_company, canonical_metric, quarter_no + 1 AS quarter_no, value_num AS previous_value
    FROM comparable_facts
)
NATURAL LEFT JOIN (
    SELECT canonical_company, canonical_metric, quarter_no + 4 AS quarter_no, value_num AS year_ago_value
    FROM comparable_facts
)
