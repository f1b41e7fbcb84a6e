WITH ev AS (
    SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS event_at,
           try_cast(id AS DECIMAL(38, 0)) AS event_num,
           payload.pull_request AS pr
    FROM pr_events
    WHERE payload.pull_request.id IS NOT NULL
), commits AS (
    SELECT event_at, event_num, pr.id AS pr_id, pr.base.repo.id AS repo_id, c.sha AS sha,
           c.commit.message AS message
    FROM ev, unnest(pr.commits_list) AS t(c)
    WHERE c.sha IS NOT NULL
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pr_id, sha
                                     ORDER BY event_at DESC NULLS LAST, event_num DESC NULLS LAST) AS rn
        FROM commits) WHERE rn = 1
)
SELECT repo_id, count(*) AS commits,
       count(*) FILTER (WHERE length(message) BETWEEN 1 AND 80) AS good_messages,
       count(*) FILTER (WHERE length(message) BETWEEN 1 AND 80) / count(*) AS good_share
FROM newest
GROUP BY 1
