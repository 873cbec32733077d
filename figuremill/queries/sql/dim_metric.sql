SELECT canonical_metric, metric_type, expected_unit FROM metric_dictionary
