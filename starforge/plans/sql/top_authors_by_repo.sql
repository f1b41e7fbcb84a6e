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
), counts AS (
    SELECT pr.base.repo.id AS repo_id, pr.user.id AS user_id, count(*) AS merged_pull_requests
    FROM newest WHERE pr.merged AND pr.user.id IS NOT NULL
    GROUP BY 1, 2
)
SELECT repo_id, rank::INTEGER AS rank, user_id, merged_pull_requests FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id
                                 ORDER BY merged_pull_requests DESC, user_id) AS rank
    FROM counts) WHERE rank <= 3
