-- Requested paths that are neither a file nor a directory holding files.
WITH req AS (
    SELECT request_id, feed, dt, unnest(list_distinct(paths)) AS requested FROM publish_requests
)
SELECT r.request_id, r.feed, r.dt, r.requested
FROM req r
WHERE NOT EXISTS (SELECT 1 FROM publish_files f
                  WHERE f.path = r.requested OR starts_with(f.path, r.requested || '/'))
