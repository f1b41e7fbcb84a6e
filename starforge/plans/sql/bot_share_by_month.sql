WITH prs AS (
    SELECT payload.pull_request.id AS pr_id,
           min(try_strptime(payload.pull_request.created_at, '%Y-%m-%dT%H:%M:%SZ')) AS c,
           bool_or(coalesce(payload.pull_request.user.type = 'Bot', false)) AS bot
    FROM pr_events WHERE payload.pull_request.id IS NOT NULL
    GROUP BY 1
)
SELECT strftime(c, '%Y-%m') AS month, count(*) AS pull_requests,
       count(*) FILTER (WHERE bot) AS bot_pull_requests,
       count(*) FILTER (WHERE bot) / count(*) AS bot_share
FROM prs
GROUP BY 1
