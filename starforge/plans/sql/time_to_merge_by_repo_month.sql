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
), merged AS (
    SELECT pr.base.repo.full_name AS repo_full_name,
           try_strptime(pr.created_at, '%Y-%m-%dT%H:%M:%SZ') AS c,
           try_strptime(pr.merged_at, '%Y-%m-%dT%H:%M:%SZ') AS m
    FROM newest WHERE pr.merged
)
SELECT repo_full_name, strftime(m, '%Y-%m') AS merge_month,
       count(*) AS merged_pull_requests,
       avg((epoch(m) - epoch(c)) / 3600.0) AS avg_hours,
       max((epoch(m) - epoch(c)) / 3600.0) AS max_hours
FROM merged WHERE c IS NOT NULL AND m IS NOT NULL
GROUP BY 1, 2
