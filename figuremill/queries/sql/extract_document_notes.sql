-- uses: validate_records
SELECT source_file, note_type, try_cast(record_json AS JSON) ->> note_type AS note
FROM (SELECT *, unnest(['entity_notes', 'definition_notes']) AS note_type FROM extraction_records)
JOIN validate_records USING (source_file)
WHERE status = 'ok' AND note <> ''
