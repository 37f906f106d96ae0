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
), steps AS (
    SELECT DISTINCT * FROM cycle_steps
), sends AS (
    SELECT DISTINCT step_id, step AS entity, logged_at, response_id, unnest(sent_keys) AS sage_id
    FROM steps WHERE step IN ('customers', 'invoices')
), outcomes AS (
    SELECT s.*, CASE WHEN c.response_id IS NULL THEN 'failed' WHEN a.ok IS NULL THEN 'left_out'
                     WHEN a.ok THEN 'accepted' ELSE 'rejected' END AS outcome
    FROM sends s
    LEFT JOIN counted c ON c.response_id = s.response_id AND c.entity = s.entity
    LEFT JOIN answers a ON a.response_id = s.response_id AND a.entity = s.entity AND a.sage_id = s.sage_id
    WHERE s.sage_id IS NOT NULL
)
SELECT entity, sage_id, count(*) AS sends, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'left_out') AS left_out,
       count(*) FILTER (outcome = 'failed') AS failed, max(logged_at) AS last_sent,
       last(outcome ORDER BY logged_at, step_id) AS last_outcome
FROM outcomes GROUP BY entity, sage_id
