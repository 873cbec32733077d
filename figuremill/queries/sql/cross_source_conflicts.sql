-- uses: snapshot_fact
SELECT canonical_company, period, canonical_metric, value_raw, n_sources FROM snapshot_fact WHERE NOT cross_source_agrees
