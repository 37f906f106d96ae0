WITH counted AS (
    SELECT response_id, entity, sent_at, body FROM receiver_responses
    WHERE http_status BETWEEN 200 AND 299
      AND (CASE WHEN json_valid(body) THEN json_extract(body, '$.success')::VARCHAR END) = 'true'
), acks AS (
    SELECT entity, json_extract_string(body, '$.data.processed[' || i || '].sage_id') AS sage_id,
           json_extract_string(body, '$.data.processed[' || i || '].status') AS status
    FROM counted, range(0, CAST(coalesce(json_array_length(body, '$.data.processed'), 0) AS BIGINT)) t(i)
), accepted AS (
    SELECT DISTINCT sage_id FROM acks
    WHERE entity = 'invoices' AND sage_id IS NOT NULL AND status IN ('created', 'updated', 'partially_updated')
)
SELECT d.id, d.sage_ecriture_id, d.invoice_sage_id, d.sync_date
FROM outbox_due_dates d
WHERE d.synced = true AND d.invoice_sage_id IN (SELECT sage_id FROM accepted)
