"""Merge prediction: will a pull request be merged, judged when it opens?

Examples are PRs whose newest snapshot is closed; the label is whether it was
merged. Features come only from each PR's earliest event, so nothing learned
from later activity leaks in. A Spark ML pipeline (indexing, one-hot encoding,
logistic regression) trains on the executors; only model coefficients reach
the driver.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import latest_by
from starforge.plans.staging import PR, event_number
from starforge.functions.times import parse_utc

CATEGORICAL = ("author_association", "author_type")
NUMERIC = ("title_len", "body_len", "body_missing", "body_blank", "additions", "deletions",
           "changed_files", "commits", "base_stars", "from_other_repo", "is_bot")
HOLDOUT_MOD = 5


def merge_examples(events: DataFrame) -> DataFrame:
    """One row per closed PR: label and opening-time features."""
    pr = F.col(PR)
    rows = events.select(
        pr["id"].alias("pull_request_id"),
        parse_utc("created_at").alias("event_at"),
        event_number("id").alias("event_num"),
        pr["state"].alias("state"), pr["merged"].alias("merged"),
        F.coalesce(pr["author_association"], F.lit("missing")).alias("author_association"),
        F.coalesce(pr["user"]["type"], F.lit("unknown")).alias("author_type"),
        pr["title"].alias("title"), pr["body"].alias("body"),
        pr["additions"].alias("additions"), pr["deletions"].alias("deletions"),
        pr["changed_files"].alias("changed_files"), pr["commits"].alias("commits"),
        pr["base"]["repo"]["stargazers_count"].alias("stars"),
        pr["head"]["repo"]["id"].alias("head_repo_id"),
        pr["base"]["repo"]["id"].alias("base_repo_id"),
    ).filter(F.col("pull_request_id").isNotNull())
    newest = latest_by(rows, ["pull_request_id"], [("event_at", True), ("event_num", True)])
    first = latest_by(rows, ["pull_request_id"], [("event_at", False), ("event_num", False)])
    labels = (newest.filter(F.col("state") == "closed")
              .select("pull_request_id",
                      F.coalesce(F.col("merged"), F.lit(False)).cast("double").alias("label")))

    def log_count(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double"))

    feats = first.select(
        "pull_request_id", "author_association", "author_type",
        F.log1p(F.coalesce(F.char_length("title"), F.lit(0)).cast("double")).alias("title_len"),
        F.log1p(F.coalesce(F.char_length("body"), F.lit(0)).cast("double")).alias("body_len"),
        F.col("body").isNull().cast("double").alias("body_missing"),
        F.coalesce(F.length(F.trim("body")) == 0, F.lit(False)).cast("double").alias("body_blank"),
        log_count("additions").alias("additions"), log_count("deletions").alias("deletions"),
        log_count("changed_files").alias("changed_files"), log_count("commits").alias("commits"),
        log_count("stars").alias("base_stars"),
        (~F.coalesce(F.col("head_repo_id") == F.col("base_repo_id"), F.lit(False)))
        .cast("double").alias("from_other_repo"),
        (F.col("author_type") == "Bot").cast("double").alias("is_bot"))
    return feats.join(labels, "pull_request_id")


def merge_pipeline() -> Pipeline:
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep",
                           stringOrderType="alphabetAsc") for c in CATEGORICAL]
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                           outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                               regParam=0.01, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[*index, onehot, assemble, model])


def predict_merge_outcome(events: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Train on PRs whose id mod 5 is not 0; score the others.

    With ``model_dir`` the fitted pipeline (which records its feature list) is
    saved there, with the hold-out area under the ROC curve beside it.
    """
    examples = merge_examples(events)
    held = F.pmod(F.col("pull_request_id"), F.lit(HOLDOUT_MOD)) == 0
    train = examples.filter(~held)
    test = examples.filter(held)
    fitted = merge_pipeline().fit(train)
    scored = fitted.transform(test)
    if model_dir is not None:
        fitted.write().save(os.path.join(model_dir, "pipeline"))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(scored)
        spark = events.sparkSession
        spark.createDataFrame(
            [(float(auc), ",".join(CATEGORICAL + NUMERIC))],
            "holdout_auc double, features string").write.parquet(
            os.path.join(model_dir, "report"))
    return scored.select("pull_request_id",
                         vector_to_array("probability")[1].alias("merge_probability"))
