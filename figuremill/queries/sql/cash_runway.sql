-- uses: comparable_facts
SELECT
    canonical_company,
    period,
    cash.value_num AS cash_m,
    burn.value_num AS burn_m,
    coalesce(burn.reported_label ILIKE '%quarter%', false) AS burn_is_quarterly,
    if(burn_m < 0 AND NOT burn_is_quarterly, cash_m / -burn_m, NULL) AS runway_months
FROM comparable_facts AS cash JOIN comparable_facts AS burn USING (canonical_company, period)
WHERE cash.canonical_metric = 'cash_balance' AND burn.canonical_metric = 'monthly_net_burn'
