WITH prs AS (
    SELECT author, date_trunc('month', created)::DATE AS month
    FROM (SELECT payload.pull_request.user.id AS author,
                 try_strptime(payload.pull_request.created_at, '%Y-%m-%dT%H:%M:%SZ') AS created,
                 row_number() OVER (PARTITION BY payload.pull_request.id ORDER BY created_at DESC, id::DECIMAL(38, 0) DESC) AS place
          FROM pr_events WHERE payload.pull_request.id IS NOT NULL)
    WHERE place = 1 AND author IS NOT NULL AND created IS NOT NULL
), firsts AS (SELECT author, min(month) AS cohort FROM prs GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort, n, unnest(generate_series(cohort, (SELECT max(month) FROM prs), INTERVAL 1 MONTH))::DATE AS month FROM sizes
)
SELECT g.cohort AS cohort_month, datediff('month', g.cohort, g.month)::INT AS months_since, g.n AS authors,
       count(DISTINCT p.author) AS active_authors, count(DISTINCT p.author) / g.n AS retention
FROM grid g LEFT JOIN (SELECT * FROM prs JOIN firsts USING (author)) p ON p.cohort = g.cohort AND p.month = g.month
GROUP BY 1, 2, 3
