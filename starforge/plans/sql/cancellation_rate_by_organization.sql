WITH ev AS (
    SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS event_at,
           try_cast(id AS DECIMAL(38, 0)) AS event_num,
           payload.pull_request AS pr, org
    FROM pr_events
    WHERE payload.pull_request.id IS NOT NULL
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pr.id
                                     ORDER BY event_at DESC NULLS LAST, event_num DESC NULLS LAST) AS rn
        FROM ev) WHERE rn = 1
)
SELECT CASE WHEN org.type = 'Organization' AND org.id IS NOT NULL THEN org.id ELSE -1 END AS organization_id,
       count(*) AS closed_pull_requests,
       count(*) FILTER (WHERE NOT coalesce(pr.merged, false)) AS canceled,
       count(*) FILTER (WHERE NOT coalesce(pr.merged, false)) / count(*) AS cancel_rate
FROM newest WHERE pr.state = 'closed'
GROUP BY 1
