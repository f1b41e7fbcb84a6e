SELECT DISTINCT id AS event_id, c.sha AS commit_sha, payload.pull_request.id AS pull_request_id,
       try_strptime(c.commit.committer.date, '%Y-%m-%dT%H:%M:%SZ') AS committed_at,
       c.commit.message AS message, c.stats.additions AS additions, c.stats.deletions AS deletions,
       c.stats.total AS total, c.commit.comment_count AS comment_count,
       coalesce(len(c.parents), 0)::INTEGER AS parent_count
FROM pr_events, unnest(payload.pull_request.commits_list) AS t(c)
WHERE c.sha IS NOT NULL
