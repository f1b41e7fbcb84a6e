WITH ev AS (
    SELECT DISTINCT ON (id) payload.pull_request.base.repo AS repo, id::DECIMAL(38, 0) AS num,
           strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS seen_at
    FROM pr_events WHERE payload.pull_request.base.repo.id IS NOT NULL ORDER BY id
), spine AS (
    SELECT id, unnest(generate_series(first, (SELECT max(seen_at)::DATE FROM ev), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT repo.id AS id, min(seen_at)::DATE AS first FROM ev GROUP BY 1)
)
SELECT s.id AS repo_id, s.day, last.stargazers_count AS stargazers_count, last.forks_count AS forks_count,
       last.open_issues_count AS open_issues_count, n AS events
FROM (SELECT s.id, s.day, arg_max(e.repo, (e.seen_at, e.num)) AS last, count(*) FILTER (e.seen_at::DATE = s.day) AS n
      FROM spine s JOIN ev e ON e.repo.id = s.id AND e.seen_at::DATE <= s.day GROUP BY 1, 2) s
