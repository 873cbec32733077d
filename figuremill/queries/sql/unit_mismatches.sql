-- uses: snapshot_fact
SELECT canonical_company, period, canonical_metric, value_raw, unit, expected_unit
FROM snapshot_fact JOIN metric_dictionary USING (canonical_metric)
WHERE unit <> expected_unit
