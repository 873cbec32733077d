-- uses: snapshot_fact
SELECT
    canonical_company,
    count(*) AS n_facts,
    count(DISTINCT period) AS n_periods,
    n_periods - count(DISTINCT period) FILTER (provenance = 'own_report') AS n_periods_without_report,
    avg((verification = 'pair')::INT) AS verified_share,
    avg(has_cross_source_check::INT) AS cross_checked_share,
    count(*) FILTER (NOT cross_source_agrees) AS n_conflicts,
    count(*) FILTER (possible_restatement) AS n_restatements,
    count(*) FILTER (unit <> expected_unit) AS n_unit_mismatches
FROM snapshot_fact LEFT JOIN metric_dictionary USING (canonical_metric)
GROUP BY canonical_company
