-- Where the column header sits in each preamble landing, against the configured skip.
WITH stats AS (
    SELECT fetch_id, bool_or(regexp_matches(value, '[^ \t\r\n]')) AS has_text
    FROM feed_lines GROUP BY fetch_id
), ranked AS (
    SELECT l.fetch_id, l.feed, l.dt,
           row_number() OVER (PARTITION BY l.feed, l.dt ORDER BY l.fetched_at DESC, l.fetch_id DESC) AS rn
    FROM fetch_log l JOIN stats s USING (fetch_id)
    WHERE l.status = 200 AND s.has_text
), hdr AS (
    SELECT fetch_id, min(line_no) AS header_line FROM feed_lines
    WHERE value = 'ADDRESS,TYPE,DATE' GROUP BY fetch_id
)
SELECT r.feed, r.dt, CAST(f.skip_rows AS INTEGER) AS skip_rows, CAST(h.header_line AS BIGINT) AS header_line,
       CAST(h.header_line - f.skip_rows AS BIGINT) AS drift,
       coalesce(h.header_line = f.skip_rows, false) AS aligned
FROM ranked r JOIN feeds f ON f.feed = r.feed AND f.layout = 'preamble'
LEFT JOIN hdr h ON h.fetch_id = r.fetch_id
WHERE r.rn = 1
