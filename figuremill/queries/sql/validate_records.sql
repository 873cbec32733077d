-- uses: record_companies, record_entries, tracked_metrics
WITH companies AS (
    SELECT
        source_file,
        count(*) AS n,
        bool_or(
            json_type(company, ['$.company_name', '$.period', '$.currency', '$.metrics'])
            IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'ARRAY']
        ) AS misshapen
    FROM record_companies
    GROUP BY ALL
),
entries AS (
    SELECT
        source_file,
        count(*) AS n,
        bool_or(
            json_type(entry, ['$.canonical_metric', '$.period', '$.reported_label', '$.value_raw'])
            IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
            OR json_type(entry, '$.notes') NOT IN ('VARCHAR', 'NULL')
        ) AS misshapen,
        bool_or((entry ->> '$.canonical_metric') NOT IN (FROM tracked_metrics)) AS untracked
    FROM record_entries
    GROUP BY source_file
)
SELECT
    source_file,
    CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(record, '$.companies') IS DISTINCT FROM 'ARRAY'
            OR json_type(record, '$.entity_notes') NOT IN ('VARCHAR', 'NULL')
            OR json_type(record, '$.definition_notes') NOT IN ('VARCHAR', 'NULL')
            OR companies.misshapen OR entries.misshapen THEN 'bad_shape'
        WHEN entries.untracked THEN 'unknown_metric'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN coalesce(companies.n, 0) END AS n_companies,
    CASE WHEN status = 'ok' THEN coalesce(entries.n, 0) END AS n_claims
FROM (SELECT source_file, try_cast(record_json AS JSON) AS record FROM extraction_records)
LEFT JOIN companies USING (source_file)
LEFT JOIN entries USING (source_file)
