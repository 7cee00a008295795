-- Age in hours of each landed body at fetch time, from its '# generated <UTC time>' stamp.
WITH stats AS (
    SELECT fetch_id, bool_or(regexp_matches(value, '[^ \t\r\n]')) AS has_text
    FROM feed_lines GROUP BY fetch_id
), ranked AS (
    SELECT l.fetch_id, l.feed, l.dt, l.fetched_at,
           row_number() OVER (PARTITION BY l.feed, l.dt ORDER BY l.fetched_at DESC, l.fetch_id DESC) AS rn
    FROM fetch_log l JOIN stats s USING (fetch_id)
    WHERE l.status = 200 AND s.has_text
), stamps AS (
    SELECT fetch_id, arg_min(value, line_no) AS value FROM feed_lines
    WHERE regexp_full_match(value, '# generated \d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    GROUP BY fetch_id
), parsed AS (
    SELECT fetch_id, try_strptime(value, '# generated %Y-%m-%dT%H:%M:%SZ') AS generated_at FROM stamps
)
SELECT r.feed, r.dt, r.fetch_id, CAST(p.generated_at AS TIMESTAMP) AS generated_at,
       epoch(r.fetched_at - CAST(p.generated_at AS TIMESTAMP)) / 3600.0 AS age_hours
FROM ranked r LEFT JOIN parsed p USING (fetch_id)
WHERE r.rn = 1
