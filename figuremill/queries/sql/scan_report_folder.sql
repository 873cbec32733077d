SELECT
    source_file,
    nullif(nullif(replace(parts.company, '_', ' '), ''), 'Portfolio Snapshot') AS file_company,
    nullif(replace(parts.quarter, '_', ' '), '') AS file_period,
    coalesce(len(pages), 0)::INT AS n_pages,
    coalesce(array_to_string([coalesce(page, '') FOR page IN pages], chr(10)), '') AS report_text
FROM (
    SELECT *, regexp_extract(source_file, '(?s)^(.+)_(Q[1-4]_\p{Nd}{4})\.pdf$', ['company', 'quarter']) AS parts
    FROM report_files
)
WHERE ends_with(source_file, '.pdf')
