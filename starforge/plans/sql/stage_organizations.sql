SELECT DISTINCT org.login, org.id, org.node_id, org.url, org.description, org.name, org.company,
       org.blog, org.location, org.email, org.twitter_username, org.is_verified,
       org.has_organization_projects, org.has_repository_projects, org.public_repos,
       org.public_gists, org.followers, org.following, org.html_url, org.created_at,
       org.updated_at, org.type
FROM pr_events WHERE org IS NOT NULL
