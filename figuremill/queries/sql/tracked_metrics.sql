SELECT unnest([
    'recognized_revenue', 'arr', 'gross_margin', 'ebitda', 'net_dollar_retention', 'logo_churn',
    'cash_balance', 'monthly_net_burn', 'headcount'
]) AS metric
