-- Verdict of every fetch attempt: timeout, bad_status, empty_body or ok.
WITH stats AS (
    SELECT fetch_id,
           count(DISTINCT line_no) AS line_count,
           bool_or(regexp_matches(value, '[^ \t\r\n]')) AS has_text
    FROM feed_lines
    GROUP BY fetch_id
), judged AS (
    SELECT l.fetch_id, l.feed, l.dt, CAST(l.status AS INTEGER) AS status,
           CAST(l.fetched_at AS TIMESTAMP) AS fetched_at,
           CASE WHEN l.status IS NULL THEN 'timeout'
                WHEN l.status <> 200 THEN 'bad_status'
                WHEN NOT coalesce(s.has_text, false) THEN 'empty_body'
                ELSE 'ok' END AS verdict,
           CAST(coalesce(s.line_count, 0) AS BIGINT) AS line_count
    FROM fetch_log l LEFT JOIN stats s USING (fetch_id)
)
SELECT fetch_id, feed, dt, status, fetched_at, verdict, verdict = 'ok' AS ok, line_count
FROM judged
