-- uses: metric_pivot, snapshot_fact
SELECT (row_number() OVER (ORDER BY canonical_company, period_sort, period))::INT AS row_no, metric_pivot.*
FROM metric_pivot NATURAL JOIN (SELECT DISTINCT period, period_sort FROM snapshot_fact)
QUALIFY row_no <= 40
