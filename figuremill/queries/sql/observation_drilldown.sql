-- uses: stage_observations
SELECT
    canonical_company, period, canonical_metric, reported_company, source_file, provenance, reported_label,
    value_raw, value_num, unit, verification, notes, loaded_at
FROM stage_observations
WHERE starts_with(canonical_company, 'Vel') AND period = 'Q2 2025'
