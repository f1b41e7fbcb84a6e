WITH RECURSIVE ends AS (
    SELECT payload.pull_request.head.repo.id AS head, payload.pull_request.base.repo.id AS base
    FROM pr_events
), nodes AS (
    SELECT head AS node FROM ends WHERE head IS NOT NULL
    UNION SELECT base FROM ends WHERE base IS NOT NULL
), edges AS (
    SELECT head AS src, base AS dst FROM ends WHERE head IS NOT NULL AND base IS NOT NULL AND head <> base
    UNION SELECT base, head FROM ends WHERE head IS NOT NULL AND base IS NOT NULL AND head <> base
), reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
), comp AS (
    SELECT node, min(other) AS component_id FROM reach GROUP BY 1
)
SELECT node AS repo_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
