-- Attempts, failures and timeouts per feed and UTC calendar day of fetching.
WITH stats AS (
    SELECT fetch_id, bool_or(regexp_matches(value, '[^ \t\r\n]')) AS has_text
    FROM feed_lines GROUP BY fetch_id
)
SELECT l.feed, date_trunc('day', l.fetched_at) AS window_start,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT (l.status IS NOT NULL AND l.status = 200 AND coalesce(s.has_text, false)))
            AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE l.status IS NULL) AS BIGINT) AS timeouts
FROM fetch_log l LEFT JOIN stats s USING (fetch_id)
GROUP BY l.feed, date_trunc('day', l.fetched_at)
