-- uses: extract_reports, normalised_claims, classify_lines
SELECT
    claim.source_file,
    claim.company_no,
    claim.claim_no,
    claim.canonical_metric,
    claim.value_raw,
    count(line_no) AS n_mentions,
    min(line_no) AS line_no,
    arg_min(line_text, line_no) AS line_text
FROM normalised_claims AS claim
JOIN extract_reports USING (source_file, company_no, claim_no)
LEFT JOIN classify_lines AS line
    ON line.source_file = claim.source_file AND value_norm <> '' AND contains(line_text, value_norm)
    AND regexp_matches(line_text, '(^|[^0-9])' || regexp_escape(value_norm) || '($|[^0-9])')
WHERE verification = 'none'
GROUP BY ALL
