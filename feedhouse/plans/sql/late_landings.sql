-- Usable attempts fetched after a usable attempt for a later day of the same feed.
WITH stats AS (
    SELECT fetch_id, bool_or(regexp_matches(value, '[^ \t\r\n]')) AS has_text
    FROM feed_lines GROUP BY fetch_id
), ok AS (
    SELECT l.fetch_id, l.feed, l.dt, l.fetched_at
    FROM fetch_log l JOIN stats s USING (fetch_id)
    WHERE l.status = 200 AND s.has_text
)
SELECT a.fetch_id, a.feed, a.dt, a.fetched_at, max(b.dt) AS newer_dt,
       CAST(date_diff('day', a.dt, CAST(a.fetched_at AS DATE)) AS INTEGER) AS lag_days
FROM ok a JOIN ok b ON a.feed = b.feed AND b.dt > a.dt AND b.fetched_at < a.fetched_at
GROUP BY a.fetch_id, a.feed, a.dt, a.fetched_at
