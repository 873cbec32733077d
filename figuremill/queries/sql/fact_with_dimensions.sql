-- uses: snapshot_fact, dim_company, dim_metric, metric_pivot
SELECT
    canonical_company, period, canonical_metric, metric_key, value_num, unit, provenance, n_sources,
    possible_restatement, former_names, reporting_currency, n_source_documents, metric_type, expected_unit,
    metrics_extracted
FROM snapshot_fact
JOIN dim_company USING (canonical_company)
JOIN metric_pivot USING (canonical_company, period)
LEFT JOIN dim_metric USING (canonical_metric)
