"""Networks hidden in the feed: fork networks, collaboration groups, commit DAGs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components, dag_depth_and_ancestors
from starforge.plans.staging import PR


def fork_network_components(events: DataFrame) -> DataFrame:
    """Repositories linked by pull requests from a head repository into a
    different base repository, grouped into connected fork networks."""
    pr = F.col(PR)
    ends = events.select(pr["head"]["repo"]["id"].alias("head"),
                         pr["base"]["repo"]["id"].alias("base"))
    nodes = (ends.select(F.explode(F.array("head", "base")).alias("node"))
             .filter(F.col("node").isNotNull()).distinct())
    edges = (ends.filter(F.col("head").isNotNull() & F.col("base").isNotNull()
                         & (F.col("head") != F.col("base")))
             .select(F.col("head").alias("src"), F.col("base").alias("dst")).distinct())
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("repo_id"), "component_id", "component_size")


def collaboration_components(events: DataFrame) -> DataFrame:
    """Users connected by working on the same pull request as author, reviewer,
    assignee or merger; edges run from each event's author to the others."""
    pr = F.col(PR)
    others = F.concat(
        F.transform(F.coalesce(pr["requested_reviewers"], F.array()), lambda u: u["id"]),
        F.transform(F.coalesce(pr["assignees"], F.array()), lambda u: u["id"]),
        F.array(pr["assignee"]["id"], pr["merged_by"]["id"]))
    rows = events.select(pr["user"]["id"].alias("author"), others.alias("others"))
    nodes = (rows.select(F.explode(F.concat(F.array("author"), "others")).alias("node"))
             .filter(F.col("node").isNotNull()).distinct())
    edges = (rows.filter(F.col("author").isNotNull())
             .select(F.col("author").alias("src"), F.explode("others").alias("dst"))
             .filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
             .distinct())
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("user_id"), "component_id", "component_size")


def commit_ancestry_depth(events: DataFrame) -> DataFrame:
    """Each commit's distance from its PR's first commits and its number of
    ancestors, following parent links that stay inside the PR."""
    pr = F.col(PR)
    commits = (events.select(pr["id"].alias("pull_request_id"),
                             F.explode(pr["commits_list"]).alias("c"))
               .filter(F.col("pull_request_id").isNotNull() & F.col("c.sha").isNotNull()))
    nodes = commits.select("pull_request_id", F.col("c.sha").alias("node")).distinct()
    links = (commits.select("pull_request_id", F.col("c.sha").alias("child"),
                            F.explode("c.parents.sha").alias("parent"))
             .filter(F.col("parent").isNotNull()).distinct())
    known = (events.select(pr["id"].alias("pr"), F.explode(pr["commits_list"]["sha"]).alias("known"))
             .filter(F.col("pr").isNotNull() & F.col("known").isNotNull()).distinct())
    edges = (links.join(known, (F.col("pull_request_id") == F.col("pr"))
                        & (F.col("parent") == F.col("known")))
             .select("pull_request_id", "child", "parent"))
    out = dag_depth_and_ancestors(nodes, edges, "pull_request_id")
    return out.select("pull_request_id", F.col("node").alias("commit_sha"), "depth", "ancestors")
