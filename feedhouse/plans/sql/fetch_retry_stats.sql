-- Attempts per (feed, dt), failures before the first ok one and whole minutes to it.
WITH stats AS (
    SELECT fetch_id, bool_or(regexp_matches(value, '[^ \t\r\n]')) AS has_text
    FROM feed_lines GROUP BY fetch_id
), v AS (
    SELECT l.feed, l.dt, l.fetch_id, l.fetched_at,
           l.status = 200 AND coalesce(s.has_text, false) AS ok,
           row_number() OVER (PARTITION BY l.feed, l.dt ORDER BY l.fetched_at, l.fetch_id) AS rn,
           first_value(l.fetched_at) OVER (PARTITION BY l.feed, l.dt ORDER BY l.fetched_at, l.fetch_id) AS first_at
    FROM fetch_log l LEFT JOIN stats s USING (fetch_id)
), agg AS (
    SELECT feed, dt, count(*) AS attempts, min(rn) FILTER (WHERE ok) AS first_ok_rn,
           min(first_at) AS first_at, arg_min(fetched_at, rn) FILTER (WHERE ok) AS ok_at
    FROM v GROUP BY feed, dt
)
SELECT feed, dt, CAST(attempts AS BIGINT) AS attempts,
       CAST(coalesce(first_ok_rn - 1, attempts) AS BIGINT) AS failed_before,
       first_ok_rn IS NOT NULL AS succeeded,
       CAST(floor(epoch(ok_at - first_at) / 60) AS BIGINT) AS minutes_to_ok
FROM agg
