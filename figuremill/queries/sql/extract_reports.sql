-- uses: normalised_claims, normalised_pairs
SELECT
    source_file, company_no, claim_no, company_name, period, currency, canonical_metric, reported_label, value_raw,
    CASE (
        SELECT bool_or(pair.label_norm = claim.label_norm)
        FROM normalised_pairs AS pair
        WHERE pair.source_file = claim.source_file AND pair.period = claim.period
            AND pair.value_norm = claim.value_norm
    ) WHEN true THEN 'pair' WHEN false THEN 'value_only' ELSE 'none' END AS verification,
    notes
FROM normalised_claims AS claim
