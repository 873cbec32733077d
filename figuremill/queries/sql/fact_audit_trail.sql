-- uses: snapshot_fact
WITH newest AS (
    SELECT
        source_file,
        first(note ORDER BY loaded_at DESC, note) FILTER (note_type = 'entity_notes') AS entity_note,
        first(note ORDER BY loaded_at DESC, note) FILTER (note_type = 'definition_notes') AS definition_note
    FROM document_notes
    GROUP BY ALL
)
SELECT
    canonical_company, period, canonical_metric, source_file, reported_label, value_raw, verification,
    cross_source_agrees, notes, entity_note, definition_note
FROM snapshot_fact LEFT JOIN newest USING (source_file)
WHERE verification <> 'pair' OR NOT cross_source_agrees
