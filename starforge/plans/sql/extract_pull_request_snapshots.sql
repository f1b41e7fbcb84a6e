SELECT id AS event_id, payload.pull_request.id AS pull_request_id, payload.pull_request.number AS number,
       payload.pull_request.title AS title,
       CASE WHEN payload.pull_request.body IS NULL THEN 'No Pull Request body available'
            ELSE substring(payload.pull_request.body, 1, 50) END AS body,
       CASE WHEN payload.pull_request.locked THEN 'Is locked' ELSE 'Is not locked' END AS locked,
       CASE WHEN payload.pull_request.merged THEN 'Is merged' ELSE 'Is not merged' END AS merged,
       CASE WHEN payload.pull_request.mergeable THEN 'Is mergeable'
            WHEN NOT payload.pull_request.mergeable THEN 'Is not mergeable' ELSE 'Not available' END AS mergeable,
       payload.pull_request.merge_commit_sha AS merge_commit_sha,
       payload.pull_request.author_association AS author_association
FROM pr_events
