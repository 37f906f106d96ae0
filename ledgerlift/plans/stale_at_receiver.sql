WITH counted AS (
    -- Responses whose acknowledgements count: HTTP 2xx, valid JSON, success is the literal true.
    SELECT response_id, entity, sent_at, body FROM receiver_responses
    WHERE http_status BETWEEN 200 AND 299
      AND (CASE WHEN json_valid(body) THEN json_extract(body, '$.success')::VARCHAR END) = 'true'
), acks AS (
    SELECT response_id, entity, sent_at,
           json_extract_string(body, '$.data.processed[' || i || '].sage_id') AS sage_id,
           json_extract_string(body, '$.data.processed[' || i || '].status') AS status
    FROM counted, range(0, CAST(coalesce(json_array_length(body, '$.data.processed'), 0) AS BIGINT)) t(i)
), answers AS (
    SELECT response_id, entity, sage_id, max(sent_at) AS sent_at,
           bool_or(coalesce(CASE entity WHEN 'customers' THEN status IN ('created', 'updated')
                                        WHEN 'invoices' THEN status IN ('created', 'updated', 'partially_updated')
                            END, false)) AS ok
    FROM acks WHERE sage_id IS NOT NULL GROUP BY ALL
), accepted AS (
    SELECT entity, sage_id, max(sent_at) AS last_accepted FROM answers WHERE ok GROUP BY entity, sage_id
), account_ok AS (
    SELECT CT_Num, change_seq, change_ts FROM account_changes
    WHERE starts_with(CT_Num, '411')
      AND NOT (coalesce(length(CT_Num) > 50, false) OR coalesce(length(CT_Intitule) > 255, false)
               OR coalesce(length(CT_Contact) > 255, false) OR coalesce(length(CT_EMail) > 255, false)
               OR coalesce(length(CT_Telephone) > 50, false))
), document_ok AS (
    SELECT DO_Piece, change_seq, change_ts FROM doc_header_changes
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date IS NOT NULL AND DO_TotalTTC IS NOT NULL
      AND length(DO_Piece) <= 50 AND length(DO_Tiers) <= 50
      AND length(coalesce(DO_Ref, '')) <= 100 AND length(coalesce(cbCreateur, 'SAGE')) <= 100
), entry_ok AS (
    SELECT EC_No, EC_Piece, change_seq, change_ts FROM entry_changes
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
      AND EC_Piece IS NOT NULL AND length(CT_Num) <= 50 AND length(coalesce(EC_Reference, '')) <= 100
), changed AS (
    SELECT 'customers' AS entity, CT_Num AS sage_id, arg_max(change_ts, change_seq) AS ts FROM account_ok GROUP BY CT_Num
    UNION ALL SELECT 'invoices', DO_Piece, arg_max(change_ts, change_seq) FROM document_ok GROUP BY DO_Piece
    UNION ALL SELECT 'invoices', arg_max(EC_Piece, change_seq), arg_max(change_ts, change_seq) FROM entry_ok GROUP BY EC_No
), queue AS (
    SELECT 'customers' AS entity, sage_id FROM outbox_customers WHERE synced IS NOT true
    UNION SELECT 'invoices', sage_id FROM outbox_invoices
    WHERE synced IS NOT true AND sage_id IN (SELECT invoice_sage_id FROM outbox_due_dates WHERE synced IS NOT true)
), last AS (
    SELECT entity, sage_id, max(ts) AS last_change FROM changed GROUP BY entity, sage_id
)
SELECT entity, sage_id, last_accepted, last_change, (entity, sage_id) IN (SELECT (entity, sage_id) FROM queue) AS queued
FROM last JOIN accepted USING (entity, sage_id)
WHERE last_change > last_accepted
