WITH noted AS (
    SELECT DISTINCT source_file, company_name, note
    FROM raw_extractions JOIN document_notes USING (source_file)
    WHERE note_type = 'entity_notes'
)
SELECT
    reported_name,
    canonical_company,
    (SELECT count(*) FROM raw_extractions WHERE company_name = reported_name) AS n_rows_mapped,
    count(DISTINCT source_file) AS n_evidence_files,
    min(source_file) AS evidence_file
FROM (SELECT *, unnest([reported_name, canonical_company]) AS either_name FROM entity_map)
LEFT JOIN noted ON company_name = either_name AND contains(note, reported_name) AND contains(note, canonical_company)
GROUP BY reported_name, canonical_company
