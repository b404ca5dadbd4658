-- Distinct sale rows that never occur as a valid row (set difference).
SELECT trn_ref_id, code, tdate, trn_amount, vat, excise_duty FROM sales_feed
EXCEPT
SELECT trn_ref_id, code, tdate, trn_amount, vat, excise_duty FROM sales_feed
WHERE tdate IS NOT NULL AND trn_amount IS NOT NULL AND trn_amount > 0
