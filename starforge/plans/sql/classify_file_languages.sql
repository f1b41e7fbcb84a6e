WITH files AS (
    SELECT DISTINCT f.sha AS sha, f.filename AS filename
    FROM pr_events, unnest(payload.pull_request.commits_list) AS t(c), unnest(c.files) AS u(f)
    WHERE f.filename IS NOT NULL
), ext AS (
    SELECT CASE WHEN position('.' IN regexp_extract(filename, '[^/]*$')) = 0 THEN regexp_extract(filename, '[^/]*$')
                ELSE regexp_extract(regexp_extract(filename, '[^/]*$'), '[^.]*$') END AS extension
    FROM files
)
SELECT extension, CASE
        WHEN extension = '' THEN 'Empty Value'
        WHEN extension IN ('cs', 'csx') THEN 'C#'
        WHEN extension IN ('c', 'cc', 'cpp', 'cxx', 'c++', 'h', 'H', 'hh', 'hpp', 'hxx', 'h++') THEN 'C/C++'
        WHEN extension IN ('dart') THEN 'Dart'
        WHEN extension IN ('go') THEN 'Go'
        WHEN extension IN ('java', 'class', 'jar', 'jmod', 'jsp') THEN 'Java'
        WHEN extension IN ('js', 'cjs', 'mjs') THEN 'JavaScript'
        WHEN extension IN ('kt', 'kts', 'ktm') THEN 'Kotlin'
        WHEN extension IN ('lua') THEN 'Lua'
        WHEN extension IN ('php', 'phar', 'phtml', 'pht', 'phps') THEN 'PHP'
        WHEN extension IN ('py', 'pyi', 'pyc', 'pyd', 'pyo', 'pyw', 'pyz') THEN 'Python'
        WHEN extension IN ('r', 'rdata', 'rds', 'rda') THEN 'R'
        WHEN extension IN ('rb') THEN 'Ruby'
        WHEN extension IN ('rs', 'rlib') THEN 'Rust'
        WHEN extension IN ('scala', 'sc') THEN 'Scala'
        WHEN extension IN ('sql') THEN 'SQL'
        WHEN extension IN ('swift', 'SWIFT') THEN 'Swift'
        WHEN extension IN ('ts', 'tsx') THEN 'TypeScript'
        ELSE 'Other' END AS language,
       count(*) AS files
FROM ext
GROUP BY 1, 2
