SELECT source_file, generate_subscripts(companies, 1)::INT AS company_no, unnest(companies) AS company
FROM (
    SELECT source_file, json_extract(try_cast(record_json AS JSON), '$.companies[*]') AS companies
    FROM extraction_records
)
