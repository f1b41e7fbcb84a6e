WITH labelled AS (
    SELECT id AS event_id,
           CASE WHEN public THEN 'Public event' ELSE 'Private event' END AS public,
           CASE WHEN payload.pull_request.base.repo.has_issues THEN 'Has issues' ELSE 'Doesn’t have issues' END AS has_issues,
           CASE WHEN payload.pull_request.base.repo.has_downloads THEN 'Has downloads' ELSE 'Doesn’t have downloads' END AS has_downloads,
           CASE WHEN payload.pull_request.base.repo.has_wiki THEN 'Has wiki' ELSE 'Doesn’t have wiki' END AS has_wiki,
           CASE WHEN payload.pull_request.base.repo.has_pages THEN 'Has pages' ELSE 'Doesn’t have pages' END AS has_pages,
           coalesce(payload.pull_request.base.repo.homepage, 'Homepage url not available') AS homepage,
           CASE WHEN payload.pull_request.user.blog IS NULL OR payload.pull_request.user.blog = ''
                THEN 'Blog not available' ELSE payload.pull_request.user.blog END AS author_blog
    FROM pr_events
)
SELECT DISTINCT ON (event_id) *
FROM labelled
ORDER BY event_id, public, has_issues, has_downloads, has_wiki, has_pages, homepage, author_blog
