WITH RECURSIVE walks AS (
    SELECT reported_name AS origin, reported_name AS reached, []::VARCHAR[] AS passed FROM entity_map
    UNION ALL
    SELECT origin, canonical_company, list_append(passed, reached)
    FROM walks JOIN entity_map ON reported_name = reached
    WHERE canonical_company <> reached AND NOT list_contains(passed, reached)
),
ends AS (
    SELECT *
    FROM walks
    WHERE reached NOT IN (SELECT reported_name FROM entity_map WHERE reported_name <> canonical_company)
)
SELECT reported_name, reached AS final_name, len(passed)::INT AS n_hops, reached IS NULL AS hits_cycle
FROM entity_map LEFT JOIN ends ON origin = reported_name
