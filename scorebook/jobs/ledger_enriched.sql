-- Ledger rows with account and sending-system names.
SELECT l.*, a.acc_name, a.acc_type, s.system_name
FROM ledger l LEFT JOIN accounts a ON a.acc_no = l.acc_no
LEFT JOIN source_systems s ON s.system_id = l.source_system_id
