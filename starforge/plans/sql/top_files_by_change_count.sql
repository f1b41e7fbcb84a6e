WITH pairs AS (
    SELECT DISTINCT payload.pull_request.base.repo.id AS repo_id, c.sha AS sha, f.filename AS filename
    FROM pr_events, unnest(payload.pull_request.commits_list) AS t(c), unnest(c.files) AS u(f)
    WHERE c.sha IS NOT NULL AND f.filename IS NOT NULL
), counts AS (
    SELECT repo_id, filename, count(*) AS commits FROM pairs GROUP BY 1, 2
)
SELECT repo_id, rank::INTEGER AS rank, filename, commits FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id
                                 ORDER BY commits DESC, filename COLLATE "C") AS rank
    FROM counts) WHERE rank <= 5
