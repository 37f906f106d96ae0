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
), sent AS (
    -- One row per element sent, repeats included.
    SELECT s.cycle_id, s.step, coalesce(a.ok, false) AS ok
    FROM (SELECT cycle_id, step, response_id, unnest(sent_keys) AS sage_id FROM steps) s
    LEFT JOIN answers a ON a.response_id = s.response_id AND a.entity = s.step AND a.sage_id = s.sage_id
    WHERE s.sage_id IS NOT NULL
), totals AS (
    SELECT cycle_id, count(*) FILTER (step = 'customers') AS c, count(*) FILTER (step = 'customers' AND ok) AS ca,
           count(*) FILTER (step = 'invoices') AS i, count(*) FILTER (step = 'invoices' AND ok) AS ia
    FROM sent GROUP BY cycle_id
), stats AS (
    SELECT *, row_number() OVER (PARTITION BY cycle_id, step ORDER BY logged_at, step_id) AS up,
           row_number() OVER (PARTITION BY cycle_id, step ORDER BY logged_at DESC, step_id DESC) AS down
    FROM steps
), spans AS (
    SELECT cycle_id, min(logged_at) AS started_at, max(logged_at) AS ended_at FROM steps GROUP BY cycle_id
)
SELECT s.cycle_id, started_at, ended_at, coalesce(c, 0) AS customers_sent, coalesce(ca, 0) AS customers_acknowledged,
       coalesce(i, 0) AS invoices_sent, coalesce(ia, 0) AS invoices_acknowledged,
       b.customers_pending AS customers_pending_before, a.customers_pending AS customers_pending_after,
       b.invoices_pending AS invoices_pending_before, a.invoices_pending AS invoices_pending_after,
       b.due_dates_pending AS due_dates_pending_before, a.due_dates_pending AS due_dates_pending_after
FROM spans s LEFT JOIN totals t ON t.cycle_id = s.cycle_id
LEFT JOIN stats b ON b.cycle_id = s.cycle_id AND b.step = 'stats_before' AND b.up = 1
LEFT JOIN stats a ON a.cycle_id = s.cycle_id AND a.step = 'stats_after' AND a.down = 1
