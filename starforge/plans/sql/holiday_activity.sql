WITH prs AS (
    SELECT payload.pull_request.id AS pr_id,
           min(try_strptime(payload.pull_request.created_at, '%Y-%m-%dT%H:%M:%SZ'))::DATE AS d
    FROM pr_events WHERE payload.pull_request.id IS NOT NULL
    GROUP BY 1
), labelled AS (
    SELECT CASE WHEN strftime(d, '%m-%d') IN ('01-01', '10-31', '12-24', '12-25', '12-31')
                THEN 'Holiday' ELSE 'Non-holiday' END AS holiday_indicator
    FROM prs WHERE year(d) = 2023
), days AS (
    SELECT CASE WHEN strftime(d, '%m-%d') IN ('01-01', '10-31', '12-24', '12-25', '12-31')
                THEN 'Holiday' ELSE 'Non-holiday' END AS holiday_indicator, count(*)::INTEGER AS days
    FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS d)
    GROUP BY 1
)
SELECT d.holiday_indicator, d.days, coalesce(c.n, 0) AS pull_requests,
       coalesce(c.n, 0) / d.days AS per_day
FROM days d LEFT JOIN (SELECT holiday_indicator, count(*) AS n FROM labelled GROUP BY 1) c
  USING (holiday_indicator)
