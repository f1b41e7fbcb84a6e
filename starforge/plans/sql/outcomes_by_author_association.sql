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
)
SELECT pr.author_association AS author_association,
       count(*) AS pull_requests,
       count(*) FILTER (WHERE pr.state = 'open') AS open,
       count(*) FILTER (WHERE pr.state = 'closed' AND coalesce(pr.merged, false)) AS merged,
       count(*) FILTER (WHERE pr.state = 'closed' AND NOT coalesce(pr.merged, false)) AS canceled
FROM newest
GROUP BY 1
