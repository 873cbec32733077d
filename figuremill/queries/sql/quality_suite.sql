-- uses: checked_observations, tracked_metrics, dim_company, dim_metric, cross_source_conflicts, unit_mismatches
WITH key_values AS (
    SELECT 'snapshot_fact' AS relation_name, 'metric_key' AS column_name, list(metric_key) AS found FROM snapshot_fact
    UNION ALL SELECT 'dim_company', 'canonical_company', list(canonical_company) FROM dim_company
    UNION ALL SELECT 'dim_metric', 'canonical_metric', list(canonical_metric) FROM dim_metric
    UNION ALL SELECT 'entity_map', 'reported_name', list(reported_name) FROM entity_map
    UNION ALL SELECT 'metric_dictionary', 'canonical_metric', list(canonical_metric) FROM metric_dictionary
),
counted AS (
    SELECT relation_name, column_name, 'not_null' AS check_name, 'error' AS severity,
        coalesce(len(found) - list_count(found), 0) AS failures
    FROM key_values
    UNION ALL SELECT relation_name, column_name, 'unique', 'error',
        coalesce(len([n FOR n IN map_values(list_histogram(found)) IF n > 1]), 0) FROM key_values
    UNION ALL SELECT 'snapshot_fact', 'value_num', 'not_null', 'error',
        count(*) - count(value_num) FROM snapshot_fact
    UNION ALL SELECT 'entity_map', 'canonical_company', 'not_null', 'error',
        count(*) - count(canonical_company) FROM entity_map
    UNION ALL SELECT 'observations', 'canonical_metric', 'not_null', 'error',
        count(*) - count(canonical_metric) FROM checked_observations
    UNION ALL SELECT 'observations', 'value_num', 'not_null', 'error',
        count(*) - count(value_num) FROM checked_observations
    UNION ALL SELECT 'observations', 'canonical_metric', 'accepted_values', 'error', count(DISTINCT canonical_metric)
        FROM checked_observations WHERE canonical_metric NOT IN (FROM tracked_metrics)
    UNION ALL SELECT 'observations', 'unit', 'accepted_values', 'error', count(DISTINCT unit)
        FROM checked_observations WHERE unit NOT IN ('currency_m', 'pct', 'count', 'bps', 'ratio_x')
    UNION ALL SELECT 'observations', 'verification', 'accepted_values', 'error', count(DISTINCT verification)
        FROM checked_observations WHERE verification NOT IN ('pair', 'value_only', 'none')
    UNION ALL SELECT 'observations', 'provenance', 'accepted_values', 'error', count(DISTINCT provenance)
        FROM checked_observations WHERE provenance NOT IN ('own_report', 'prior_column', 'snapshot')
    UNION ALL SELECT 'snapshot_fact', 'value_num', 'cross_source_agreement', 'warn', count(*) FROM cross_source_conflicts
    UNION ALL SELECT 'snapshot_fact', 'unit', 'units_match_dictionary', 'warn', count(*) FROM unit_mismatches
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
