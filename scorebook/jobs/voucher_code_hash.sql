-- Each distinct sale id with its ten-character MD5 voucher hash.
SELECT DISTINCT trn_ref_id, upper(substr(md5(trn_ref_id), 1, 10)) AS voucher_hash
FROM sales_feed WHERE trn_ref_id IS NOT NULL
