-- uses: snapshot_fact
SELECT *, 4 * period_year + period_quarter - 1 AS quarter_no
FROM snapshot_fact JOIN metric_dictionary USING (canonical_metric)
WHERE unit = expected_unit AND regexp_full_match(period, 'Q[1-4] 20[0-9][0-9]')
