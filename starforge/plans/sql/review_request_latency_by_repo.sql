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
), per_pr AS (
    SELECT pr_id, min(event_at) FILTER (WHERE action = 'review_requested') AS first_request,
           min(created) AS created, arg_max(repo_id, (event_at, event_num)) AS repo_id
    FROM ev WHERE pr_id IS NOT NULL GROUP BY 1
)
SELECT repo_id, count(*) AS requested_pull_requests,
       avg((epoch(first_request) - epoch(created)) / 3600.0) AS avg_hours,
       max((epoch(first_request) - epoch(created)) / 3600.0) AS max_hours
FROM per_pr WHERE first_request IS NOT NULL AND created IS NOT NULL
GROUP BY 1
