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
SELECT pr.base.repo.id AS repo_id,
       count(*) AS pull_requests,
       count(*) FILTER (WHERE pr.head.repo.id IS NOT NULL AND pr.head.repo.id <> pr.base.repo.id) AS from_fork,
       count(*) FILTER (WHERE pr.head.repo.id IS NOT NULL AND pr.head.repo.id = pr.base.repo.id) AS same_repo,
       count(*) FILTER (WHERE pr.head.repo.id IS NULL) AS head_deleted
FROM newest
GROUP BY 1
