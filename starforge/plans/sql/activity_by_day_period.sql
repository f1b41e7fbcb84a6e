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
)
SELECT CASE WHEN hour(event_at) = 0 THEN 'Midnight'
            WHEN hour(event_at) <= 11 THEN 'Morning'
            WHEN hour(event_at) = 12 THEN 'Midday'
            WHEN hour(event_at) <= 18 THEN 'Afternoon'
            WHEN hour(event_at) <= 23 THEN 'Night' END AS period,
       action, count(*) AS events
FROM ev
GROUP BY 1, 2
