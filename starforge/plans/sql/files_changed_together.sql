WITH repos AS (
    SELECT DISTINCT ON (payload.pull_request.id) payload.pull_request.id AS pr, payload.pull_request.base.repo.id AS repo
    FROM pr_events WHERE payload.pull_request.id IS NOT NULL
    ORDER BY payload.pull_request.id, created_at DESC, id::DECIMAL(38, 0) DESC
), commits AS (SELECT payload.pull_request.id AS pr, unnest(payload.pull_request.commits_list) AS c FROM pr_events),
files AS (SELECT pr, unnest(c.files).filename AS name FROM commits),
touched AS (SELECT DISTINCT repo, pr, name FROM files JOIN repos USING (pr) WHERE name IS NOT NULL AND repo IS NOT NULL),
sizes AS (SELECT repo, name, count(*) AS n FROM touched GROUP BY 1, 2)
SELECT p.repo AS repo_id, p.a AS file_a, p.b AS file_b, p.n AS pull_requests, p.n / x.n AS a_brings_b, p.n / y.n AS b_brings_a
FROM (SELECT a.repo, a.name AS a, b.name AS b, count(*) AS n
      FROM touched a JOIN touched b ON a.pr = b.pr AND a.name < b.name GROUP BY 1, 2, 3 HAVING n > 1) p
JOIN sizes x ON x.repo = p.repo AND x.name = p.a JOIN sizes y ON y.repo = p.repo AND y.name = p.b
