WITH ev AS (
    SELECT id AS event_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS event_at,
           payload.action AS action, payload.pull_request.id AS pull_request_id,
           actor.id AS actor_id, repo.id AS repo_id, org.id AS org_id
    FROM pr_events
)
SELECT DISTINCT ON (event_id) *
FROM ev
ORDER BY event_id, event_at NULLS FIRST, action NULLS FIRST, pull_request_id NULLS FIRST,
         actor_id NULLS FIRST, repo_id NULLS FIRST, org_id NULLS FIRST
