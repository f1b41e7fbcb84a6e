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
SELECT pr.base.repo.full_name AS repo_full_name,
       strftime(try_strptime(pr.created_at, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m') AS created_month,
       count(*) AS pull_requests,
       coalesce(sum(CASE WHEN pr.additions <> -1 THEN pr.additions END), 0)::BIGINT AS additions,
       coalesce(sum(CASE WHEN pr.deletions <> -1 THEN pr.deletions END), 0)::BIGINT AS deletions,
       coalesce(sum(CASE WHEN pr.changed_files <> -1 THEN pr.changed_files END), 0)::BIGINT AS changed_files,
       coalesce(sum(CASE WHEN pr.commits <> -1 THEN pr.commits END), 0)::BIGINT AS commits,
       coalesce(sum(CASE WHEN pr.comments <> -1 THEN pr.comments END), 0)::BIGINT AS comments,
       coalesce(sum(CASE WHEN pr.review_comments <> -1 THEN pr.review_comments END), 0)::BIGINT AS review_comments
FROM newest
GROUP BY 1, 2
