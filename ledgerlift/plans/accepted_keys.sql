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
SELECT entity, sage_id FROM accepted
