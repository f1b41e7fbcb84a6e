SELECT DISTINCT id AS event_id, 'assignee' AS role, u.id AS user_id, payload.pull_request.id AS pull_request_id
FROM pr_events, unnest(list_concat([payload.pull_request.assignee], coalesce(payload.pull_request.assignees, []))) AS t(u)
WHERE u.id IS NOT NULL
UNION
SELECT DISTINCT id, 'reviewer', u.id, payload.pull_request.id
FROM pr_events, unnest(payload.pull_request.requested_reviewers) AS t(u)
WHERE u.id IS NOT NULL
