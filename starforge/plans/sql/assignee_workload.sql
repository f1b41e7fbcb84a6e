WITH ev AS (
    SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS event_at,
           try_cast(id AS DECIMAL(38, 0)) AS event_num,
           payload.pull_request AS pr
    FROM pr_events
    WHERE payload.pull_request.id IS NOT NULL
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pr.id
                                     ORDER BY event_at DESC NULLS LAST, event_num DESC NULLS LAST) AS rn
        FROM ev) WHERE rn = 1
), pairs AS (
    SELECT DISTINCT pr.id AS pr_id, u.id AS user_id
    FROM ev, unnest(list_concat(coalesce(pr.assignees, []), [pr.assignee])) AS t(u)
    WHERE u.id IS NOT NULL
)
SELECT p.user_id, count(*) AS pull_requests,
       count(*) FILTER (WHERE n.pr.state = 'open') AS open_pull_requests
FROM pairs p LEFT JOIN newest n ON n.pr.id = p.pr_id
GROUP BY 1
