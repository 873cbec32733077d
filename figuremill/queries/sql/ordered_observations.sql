-- uses: stage_observations
SELECT
    *,
    row_number() OVER (
        ORDER BY
            list_position(['own_report', 'prior_column', 'snapshot'], provenance),
            source_file, value_raw, reported_label NULLS LAST, currency NULLS LAST, verification, notes NULLS LAST
    ) AS precedence
FROM stage_observations
