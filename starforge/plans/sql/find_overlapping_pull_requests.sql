WITH newest AS (
    SELECT DISTINCT ON (payload.pull_request.id) payload.pull_request.id AS pr, payload.pull_request.base.repo.id AS repo,
           payload.pull_request.base.ref AS branch, payload.pull_request.state AS state
    FROM pr_events WHERE payload.pull_request.id IS NOT NULL
    ORDER BY payload.pull_request.id, created_at DESC, id::DECIMAL(38, 0) DESC
), commits AS (SELECT payload.pull_request.id AS pr, unnest(payload.pull_request.commits_list) AS c FROM pr_events),
files AS (SELECT pr, unnest(c.files).filename AS name FROM commits),
touched AS (SELECT DISTINCT repo, branch, pr, name FROM files JOIN newest USING (pr) WHERE name IS NOT NULL AND state = 'open')
SELECT a.pr AS pull_request_id, b.pr AS other_pull_request_id, a.repo AS repo_id, a.branch, count(*) AS shared_files
FROM touched a JOIN touched b ON a.repo = b.repo AND a.branch = b.branch AND a.name = b.name AND a.pr < b.pr
GROUP BY 1, 2, 3, 4
