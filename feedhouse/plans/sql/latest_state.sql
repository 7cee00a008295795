-- The stored checksum with the highest commit_seq per feed and scope, exactly as stored.
SELECT feed, scope, commit_seq, fingerprint, dt, run_id
FROM (SELECT *, row_number() OVER (PARTITION BY feed, scope ORDER BY commit_seq DESC) AS rn FROM check_state)
WHERE rn = 1
