-- Every attempt as numbered distinct lines, or one null marker row when it has none.
SELECT l.fetch_id, l.feed, l.dt, CAST(l.status AS INTEGER) AS status, l.error, x.line_no, x.value
FROM fetch_log l
LEFT JOIN (SELECT DISTINCT fetch_id, line_no, value FROM feed_lines) x USING (fetch_id)
