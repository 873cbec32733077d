-- uses: snapshot_fact
SELECT
    canonical_company, period, canonical_metric, fact.currency, value_num, rate_date,
    if(fact.currency = 'USD', 1, rate.usd_per_unit) AS usd_per_unit,
    value_num * if(fact.currency = 'USD', 1, rate.usd_per_unit) AS value_usd_m
FROM (
    SELECT *, last_day(make_date(period_year, 3 * period_quarter, 1)) AS quarter_end
    FROM snapshot_fact
    WHERE unit = 'currency_m' AND regexp_full_match(period, 'Q[1-4] 20[0-9][0-9]')
) AS fact
ASOF LEFT JOIN (SELECT DISTINCT * FROM fx_rates WHERE usd_per_unit IS NOT NULL AND currency <> 'USD') AS rate
    ON fact.currency = rate.currency AND quarter_end >= rate_date
