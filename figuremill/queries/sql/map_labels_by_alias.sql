-- uses: normalised_pairs
SELECT
    source_file, period, canonical_metric, label_raw AS reported_label, value_raw, line_no, priority,
    count(*) OVER (PARTITION BY source_file, period, canonical_metric) AS n_candidates
FROM normalised_pairs JOIN label_aliases USING (label_norm)
WHERE NOT in_snapshot
QUALIFY row_number() OVER (PARTITION BY source_file, period, canonical_metric ORDER BY priority, line_no) = 1
