-- uses: normalised_pairs, classify_lines
WITH headings AS (
    SELECT source_file, line_no, line_text
    FROM classify_lines
    WHERE line_text IN (
        SELECT company_name FROM raw_extractions
        UNION SELECT reported_name FROM entity_map
        UNION SELECT canonical_company FROM entity_map
    )
)
SELECT
    pair.source_file,
    pair.line_no,
    line_text AS reported_company,
    coalesce(canonical_company, line_text) AS canonical_company,
    period,
    label_raw,
    value_raw
FROM normalised_pairs AS pair
ASOF LEFT JOIN headings ON pair.source_file = headings.source_file AND pair.line_no > headings.line_no
LEFT JOIN entity_map ON reported_name = line_text
WHERE in_snapshot
