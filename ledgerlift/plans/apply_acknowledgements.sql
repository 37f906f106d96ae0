WITH counted AS (
    -- Responses whose acknowledgements count: HTTP 2xx, valid JSON, success is the literal true.
    SELECT response_id, entity, sent_at, body FROM receiver_responses
    WHERE http_status BETWEEN 200 AND 299
      AND (CASE WHEN json_valid(body) THEN json_extract(body, '$.success')::VARCHAR END) = 'true'
), acks AS (
    SELECT response_id, CAST(i + 1 AS INTEGER) AS item_no, entity, sent_at,
           json_extract_string(body, '$.data.processed[' || i || '].sage_id') AS sage_id,
           json_extract_string(body, '$.data.processed[' || i || '].status') AS status
    FROM counted, range(0, CAST(coalesce(json_array_length(body, '$.data.processed'), 0) AS BIGINT)) t(i)
), classified AS (
    SELECT *, coalesce(CASE entity WHEN 'customers' THEN status IN ('created', 'updated')
                                   WHEN 'invoices' THEN status IN ('created', 'updated', 'partially_updated')
                       END, false) AS ok
    FROM acks
), accepted AS (
    SELECT DISTINCT entity, sage_id FROM classified WHERE ok AND sage_id IS NOT NULL
)
, c AS (
    SELECT count(*) FILTER (WHERE a.sage_id IS NOT NULL) AS marked,
           count(*) FILTER (WHERE a.sage_id IS NULL AND (synced = false OR synced IS NULL)) AS left_pending
    FROM outbox_customers t LEFT JOIN accepted a ON a.entity = 'customers' AND a.sage_id = t.sage_id
), i AS (
    SELECT count(*) FILTER (WHERE a.sage_id IS NOT NULL) AS marked,
           count(*) FILTER (WHERE a.sage_id IS NULL AND (synced = false OR synced IS NULL)) AS left_pending
    FROM outbox_invoices t LEFT JOIN accepted a ON a.entity = 'invoices' AND a.sage_id = t.sage_id
), d AS (
    SELECT count(*) FILTER (WHERE a.sage_id IS NOT NULL) AS marked,
           count(*) FILTER (WHERE a.sage_id IS NULL AND (synced = false OR synced IS NULL)) AS left_pending,
           count(DISTINCT a.sage_id) AS keys
    FROM outbox_due_dates t LEFT JOIN accepted a ON a.entity = 'invoices' AND a.sage_id = t.invoice_sage_id
)
SELECT 'customers' AS entity, (SELECT count(*) FROM accepted WHERE entity = 'customers') AS accepted_keys,
       marked AS rows_marked, left_pending AS rows_left_pending FROM c
UNION ALL SELECT 'invoices', (SELECT count(*) FROM accepted WHERE entity = 'invoices'), marked, left_pending FROM i
UNION ALL SELECT 'due_dates', keys, marked, left_pending FROM d
