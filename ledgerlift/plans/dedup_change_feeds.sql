SELECT 'accounts' AS entity, change_seq, any_value(CT_Num) AS source_key, any_value(change_ts) AS change_ts,
       any_value(change_op) AS change_op, min(captured_at) AS first_captured_at, CAST(count(*) AS INTEGER) AS copies
FROM account_changes GROUP BY change_seq
UNION ALL
SELECT 'documents', change_seq, any_value(DO_Piece), any_value(change_ts), any_value(change_op), min(captured_at),
       CAST(count(*) AS INTEGER)
FROM doc_header_changes GROUP BY change_seq
UNION ALL
SELECT 'entries', change_seq, CAST(any_value(EC_No) AS VARCHAR), any_value(change_ts), any_value(change_op),
       min(captured_at), CAST(count(*) AS INTEGER)
FROM entry_changes GROUP BY change_seq
