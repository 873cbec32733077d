-- uses: record_companies
SELECT source_file, company_no, company, generate_subscripts(entries, 1)::INT AS claim_no, unnest(entries) AS entry
FROM (SELECT *, json_extract(company, '$.metrics[*]') AS entries FROM record_companies)
