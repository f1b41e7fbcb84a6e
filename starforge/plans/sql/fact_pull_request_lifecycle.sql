WITH ev AS (
    SELECT DISTINCT ON (id) payload.pull_request AS pr, payload.action AS action, id::DECIMAL(38, 0) AS num,
           strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS seen_at
    FROM pr_events WHERE payload.pull_request.id IS NOT NULL ORDER BY id
), gaps AS (
    SELECT *, lead(seen_at) OVER (PARTITION BY pr.id ORDER BY seen_at, num) AS next_at,
           row_number() OVER (PARTITION BY pr.id ORDER BY seen_at DESC, num DESC) AS place
    FROM ev
)
SELECT pr.id AS pull_request_id,
       max(pr.base.repo.id) FILTER (place = 1) AS repo_id, max(pr.state) FILTER (place = 1) AS state,
       max(try_strptime(pr.created_at, '%Y-%m-%dT%H:%M:%SZ')) FILTER (place = 1) AS opened_at,
       min(seen_at) FILTER (action = 'review_requested') AS first_review_requested_at,
       max(seen_at) FILTER (action = 'synchronize') AS last_pushed_at,
       min(seen_at) FILTER (action = 'closed') AS first_closed_at,
       max(try_strptime(pr.merged_at, '%Y-%m-%dT%H:%M:%SZ')) FILTER (place = 1) AS merged_at,
       count(*) FILTER (action = 'reopened') AS times_reopened, count(*) AS events,
       coalesce(sum(epoch(next_at) - epoch(seen_at)) FILTER (pr.state = 'open'), 0) / 3600.0 AS hours_open
FROM gaps GROUP BY 1
