WITH ev AS (
    SELECT DISTINCT ON (id) id, payload.action AS action, payload.pull_request.id AS pr_id,
           payload.pull_request.state AS state, payload.pull_request.merged AS merged,
           try_strptime(payload.pull_request.created_at, '%Y-%m-%dT%H:%M:%SZ') AS created,
           payload.pull_request.base.repo.id AS repo_id,
           try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS event_at,
           try_cast(id AS DECIMAL(38, 0)) AS event_num
    FROM pr_events
    ORDER BY id, event_at NULLS FIRST, event_num NULLS FIRST, action NULLS FIRST, pr_id NULLS FIRST,
             state NULLS FIRST, merged NULLS FIRST, created NULLS FIRST, repo_id NULLS FIRST
), spans AS (
    SELECT pr_id, state, event_at,
           lead(event_at) OVER (PARTITION BY pr_id ORDER BY event_at, event_num) AS next_at
    FROM ev WHERE event_at IS NOT NULL AND pr_id IS NOT NULL
), days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day
)
SELECT d.day, count(s.pr_id) AS open_pull_requests
FROM days d LEFT JOIN spans s
  ON s.state = 'open'
 AND s.event_at <= d.day + INTERVAL '23:59:59'
 AND (s.next_at IS NULL OR s.next_at > d.day + INTERVAL '23:59:59')
GROUP BY 1
