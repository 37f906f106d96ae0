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
    SELECT entity, sage_id, sent_at FROM acks
    WHERE status IN ('created', 'updated') OR entity = 'invoices' AND status = 'partially_updated'
), account_ok AS (
    SELECT DISTINCT ON (change_seq) * FROM account_changes
    WHERE starts_with(CT_Num, '411')
      AND NOT (coalesce(length(CT_Num) > 50, false) OR coalesce(length(CT_Intitule) > 255, false)
               OR coalesce(length(CT_Contact) > 255, false) OR coalesce(length(CT_EMail) > 255, false)
               OR coalesce(length(CT_Telephone) > 50, false))
    ORDER BY change_seq, captured_at
), document_ok AS (
    SELECT DISTINCT ON (change_seq) * FROM doc_header_changes
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date IS NOT NULL AND DO_TotalTTC IS NOT NULL
      AND length(DO_Piece) <= 50 AND length(DO_Tiers) <= 50
      AND length(coalesce(DO_Ref, '')) <= 100 AND length(coalesce(cbCreateur, 'SAGE')) <= 100
    ORDER BY change_seq, captured_at
), entry_ok AS (
    SELECT DISTINCT ON (change_seq) * FROM entry_changes
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
      AND EC_Piece IS NOT NULL AND length(CT_Num) <= 50 AND length(coalesce(EC_Reference, '')) <= 100
    ORDER BY change_seq, captured_at
), change AS (
    SELECT 'customers' AS entity, 'customers' AS answered_as, CT_Num AS key, change_seq, change_ts, captured_at FROM account_ok
    UNION ALL SELECT 'invoices', 'invoices', DO_Piece, change_seq, change_ts, captured_at FROM document_ok
    UNION ALL SELECT 'due_dates', 'invoices', substring(EC_Piece, 1, 50), change_seq, change_ts, captured_at FROM entry_ok
), waited AS (
    SELECT c.entity, c.change_seq, any_value(change_ts) AS change_ts, epoch_us(min(sent_at)) - epoch_us(any_value(change_ts)) AS wait
    FROM change c LEFT JOIN answers a ON a.entity = c.answered_as AND a.sage_id = c.key AND a.sent_at >= c.captured_at
    GROUP BY c.entity, c.change_seq
)
SELECT entity, CAST(date_trunc('month', change_ts) AS DATE) AS month, count(*) AS changes, count(wait) AS delivered,
       quantile_disc(wait, 0.5) / 1e6 AS median_wait, quantile_disc(wait, 0.95) / 1e6 AS p95_wait, max(wait) / 1e6 AS max_wait
FROM waited GROUP BY ALL
