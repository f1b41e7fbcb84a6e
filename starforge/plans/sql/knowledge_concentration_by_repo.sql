WITH listed AS (
    SELECT payload.pull_request.base.repo.id AS repo, created_at AS seen_at, id::DECIMAL(38, 0) AS num,
           unnest(payload.pull_request.commits_list) AS c, generate_subscripts(payload.pull_request.commits_list, 1) AS place
    FROM pr_events
), newest AS (
    SELECT DISTINCT ON (c.sha) c.sha AS sha, coalesce(c.stats.total, 0) AS total, c.author.id AS account,
           nullif(lower(regexp_replace(c.commit.author.email, '^\s+|\s+$', '', 'g')), '') AS email
    FROM listed WHERE c.sha IS NOT NULL ORDER BY c.sha, seen_at DESC, num DESC, place
), owners AS (
    SELECT DISTINCT ON (email) email, account AS owner
    FROM (SELECT email, account, count(*) AS n FROM newest WHERE email IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2)
    ORDER BY email, n DESC, account
), per_author AS (
    SELECT r.repo, coalesce(account, owner) AS author, sum(total)::BIGINT AS n
    FROM (SELECT DISTINCT repo, c.sha AS sha FROM listed WHERE repo IS NOT NULL AND c.sha IS NOT NULL) r
    JOIN newest USING (sha) LEFT JOIN owners USING (email) GROUP BY 1, 2
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY repo ORDER BY n DESC, author) - n AS before, sum(n) OVER (PARTITION BY repo) AS whole
    FROM per_author WHERE author IS NOT NULL
)
SELECT repo AS repo_id, count(p.author) AS authors, coalesce(sum(p.n) FILTER (p.author IS NOT NULL), 0)::BIGINT AS lines,
       coalesce(sum(p.n) FILTER (p.author IS NULL), 0)::BIGINT AS unattributed_lines,
       (SELECT count(*) FROM ranked r WHERE r.repo = p.repo AND 2 * before < whole) AS key_authors,
       CASE WHEN lines > 0 THEN max(p.n) FILTER (p.author IS NOT NULL) / lines END AS top_author_share
FROM per_author p GROUP BY repo
