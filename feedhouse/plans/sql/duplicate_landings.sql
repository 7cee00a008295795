-- Attempts with some line landed more than once.
WITH per_line AS (
    SELECT fetch_id, line_no, min(feed) AS feed, min(dt) AS dt, count(*) AS c
    FROM feed_lines GROUP BY fetch_id, line_no
)
SELECT fetch_id, min(feed) AS feed, min(dt) AS dt,
       CAST(count(*) AS BIGINT) AS distinct_lines, CAST(sum(c - 1) AS BIGINT) AS extra_rows
FROM per_line GROUP BY fetch_id HAVING sum(c - 1) > 0
