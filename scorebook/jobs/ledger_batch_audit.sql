-- Entries, id range, total, replays and gaps of every posting batch.
SELECT batch_id, count(*) AS entries, min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id,
       CAST(sum(txn_amt) AS DECIMAL(28, 2)) AS posted_total,
       count(*) - count(DISTINCT txn_id) AS extra_copies,
       max(txn_id) - min(txn_id) + 1 - count(DISTINCT txn_id) AS missing_ids,
       greatest(min(txn_id) - 1 - nullif((SELECT coalesce(max(e.txn_id), -1) FROM ledger_store e WHERE e.batch_id < s.batch_id), -1), 0)
           + CASE WHEN batch_id > (SELECT min(batch_id) FROM ledger_store) THEN 0 END AS gap_before,
       count(DISTINCT txn_id) FILTER (batch_id > first_id_batch) AS replayed_ids,
       count(DISTINCT (source_system_id, source_system_txn_id)) FILTER (source_system_txn_id IS NOT NULL AND batch_id > first_sale_batch) AS reposted_sales
FROM (
    SELECT *, min(batch_id) OVER (PARTITION BY txn_id) AS first_id_batch,
           min(batch_id) OVER (PARTITION BY source_system_id, source_system_txn_id) AS first_sale_batch
    FROM ledger_store
) s
GROUP BY batch_id
