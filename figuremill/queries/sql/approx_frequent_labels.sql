-- uses: normalised_pairs
SELECT label_norm, count(*) AS n_pairs, canonical_metric
FROM normalised_pairs LEFT JOIN label_aliases USING (label_norm)
GROUP BY ALL
HAVING 200 * count(*) >= (SELECT count(*) FROM normalised_pairs)
