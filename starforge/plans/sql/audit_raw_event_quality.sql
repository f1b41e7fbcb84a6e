WITH per_id AS (
    SELECT id, count(*) AS n, count(DISTINCT pr_events) AS versions,
           bool_or(org IS NULL) AS no_org,
           bool_or(payload.pull_request.head.repo IS NULL) AS no_head,
           bool_or(coalesce(len(payload.pull_request.commits_list), 0) = 0) AS no_commits
    FROM pr_events GROUP BY id
)
SELECT sum(n)::BIGINT AS rows, count(id) AS distinct_ids,
       count(*) FILTER (WHERE n > 1) AS repeated_ids,
       count(*) FILTER (WHERE versions > 1) AS conflicting_ids,
       count(*) FILTER (WHERE no_org AND id IS NOT NULL) AS null_org,
       count(*) FILTER (WHERE no_head AND id IS NOT NULL) AS null_head_repo,
       count(*) FILTER (WHERE no_commits AND id IS NOT NULL) AS no_commits
FROM per_id
