-- uses: snapshot_fact
SELECT
    canonical_company,
    period,
    (row_number() OVER (PARTITION BY canonical_company ORDER BY period_sort, period))::INT AS seq_no,
    period_sort, value_num, unit, currency, value_raw, provenance, source_file, possible_restatement
FROM snapshot_fact
WHERE starts_with(canonical_company, 'Vel') AND canonical_metric = 'arr'
