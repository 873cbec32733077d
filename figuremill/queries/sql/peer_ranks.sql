-- uses: comparable_facts
SELECT
    canonical_company, period, canonical_metric, peer_currency, value_num,
    count(*) OVER peers AS n_peers,
    rank() OVER (peers ORDER BY value_num DESC) AS peer_rank,
    (rank() OVER (peers ORDER BY value_num) - 1) / count(*) OVER peers AS share_below
FROM (SELECT *, if(unit = 'currency_m', coalesce(currency, 'unknown'), 'any') AS peer_currency FROM comparable_facts)
WINDOW peers AS (PARTITION BY period, canonical_metric, peer_currency)
