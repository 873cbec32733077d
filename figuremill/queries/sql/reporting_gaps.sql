-- uses: snapshot_fact
WITH reported AS (
    SELECT DISTINCT canonical_company, period AS last_reported_period, 4 * period_year + period_quarter - 1 AS quarter_no
    FROM snapshot_fact
    WHERE provenance = 'own_report'
),
gaps AS (
    SELECT *, (next_no - quarter_no - 1)::INT AS gap_length, unnest(range(quarter_no + 1, next_no)) AS missing_no
    FROM (SELECT *, lead(quarter_no) OVER (PARTITION BY canonical_company ORDER BY quarter_no) AS next_no FROM reported)
)
SELECT canonical_company, period, last_reported_period, gap_length, count(metric_key) AS n_recovered_facts
FROM (SELECT *, 'Q' || (missing_no % 4 + 1) || ' ' || (missing_no // 4) AS period FROM gaps)
LEFT JOIN snapshot_fact USING (canonical_company, period)
GROUP BY ALL
