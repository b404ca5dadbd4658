-- The three posting rules with their account numbers.
WITH rules AS (
    SELECT * FROM (VALUES (1, 'trn_amount', 'furniture_sale_amt'), (2, 'vat', 'gst'), (3, 'excise_duty', 'custom_duty'))
        r(leg, amount_column, acc_name)
)
SELECT CAST(r.leg AS INTEGER) AS leg, r.amount_column, r.acc_name, a.acc_no
FROM rules r LEFT JOIN accounts a ON a.acc_name = r.acc_name
