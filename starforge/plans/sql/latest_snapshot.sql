WITH cands AS (
    SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS event_at, 0 AS side, payload.pull_request.head.repo AS repo
    FROM pr_events WHERE payload.pull_request.head.repo.id IS NOT NULL
    UNION ALL
    SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ'), 1, payload.pull_request.base.repo
    FROM pr_events WHERE payload.pull_request.base.repo.id IS NOT NULL
)
SELECT repo.id AS repo_id, repo.full_name AS full_name,
       try_strptime(repo.pushed_at, '%Y-%m-%dT%H:%M:%SZ') AS pushed_at,
       repo.stargazers_count AS stargazers_count, repo.forks_count AS forks_count,
       repo.open_issues_count AS open_issues_count, repo.default_branch AS default_branch
FROM (SELECT *, row_number() OVER (PARTITION BY repo.id
                                   ORDER BY try_strptime(repo.pushed_at, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST,
                                            event_at DESC NULLS LAST, side) AS rn
      FROM cands) WHERE rn = 1
