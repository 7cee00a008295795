-- Lines of each (feed, dt) landing: its ok attempt fetched last (ties: larger fetch_id).
WITH stats AS (
    SELECT fetch_id, bool_or(regexp_matches(value, '[^ \t\r\n]')) AS has_text
    FROM feed_lines GROUP BY fetch_id
), ok AS (
    SELECT l.fetch_id, l.feed, l.dt, l.fetched_at
    FROM fetch_log l JOIN stats s USING (fetch_id)
    WHERE l.status = 200 AND s.has_text
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, dt ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM ok
)
SELECT DISTINCT f.feed, f.dt, f.fetch_id, f.line_no, f.value
FROM feed_lines f JOIN ranked r ON f.fetch_id = r.fetch_id AND r.rn = 1
