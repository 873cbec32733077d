-- uses: comparable_facts
WITH series AS (
    SELECT canonical_company, canonical_metric, list(value_num ORDER BY value_num) AS figures, (count(*) + 1) // 2 AS middle
    FROM comparable_facts
    GROUP BY ALL
    HAVING count(*) >= 8
),
levels AS (
    SELECT
        canonical_company,
        canonical_metric,
        figures[middle] AS median_value,
        list_sort([abs(figure - figures[middle]) FOR figure IN figures])[middle] AS median_deviation
    FROM series
)
SELECT canonical_company, period, canonical_metric, value_num, median_value, median_deviation
FROM comparable_facts JOIN levels USING (canonical_company, canonical_metric)
WHERE median_deviation > 0 AND abs(value_num - median_value) > 10 * median_deviation
