WITH cands AS (
    SELECT DISTINCT repo_id, pushed_at FROM (
        SELECT payload.pull_request.head.repo.id AS repo_id,
               try_strptime(payload.pull_request.head.repo.pushed_at, '%Y-%m-%dT%H:%M:%SZ') AS pushed_at
        FROM pr_events
        UNION ALL
        SELECT payload.pull_request.base.repo.id,
               try_strptime(payload.pull_request.base.repo.pushed_at, '%Y-%m-%dT%H:%M:%SZ')
        FROM pr_events)
    WHERE repo_id IS NOT NULL AND pushed_at IS NOT NULL
)
SELECT a.repo_id, a.pushed_at FROM cands a
WHERE EXISTS (SELECT 1 FROM cands b WHERE b.repo_id = a.repo_id AND b.pushed_at < a.pushed_at)
