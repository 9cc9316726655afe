"""Jobs over landed ICP score files: tiers, distributions, ranking metrics, outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import metrics as M
from leadlens.sources.tables import read_table


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "icp_scores")


def score_tiers(spark: SparkSession, root: str) -> DataFrame:
    return M.score_tiers(_scores(spark, root))


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    return M.tier_distribution(_scores(spark, root))


def sales_focus(spark: SparkSession, root: str) -> DataFrame:
    return M.sales_focus(_scores(spark, root))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.score_summary(_scores(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return M.score_histogram(_scores(spark, root))


def score_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.score_box_stats(_scores(spark, root))


def outreach_candidates(spark: SparkSession, root: str) -> DataFrame:
    return M.outreach_candidates(_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_auc(M.scored_rows(_scores(spark, root)), ["run_id"])


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return M.average_precision(M.scored_rows(_scores(spark, root)), ["run_id"])


def confusion_f1(spark: SparkSession, root: str) -> DataFrame:
    return M.confusion_f1(M.scored_rows(_scores(spark, root)), ["run_id"])


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return M.brier_score(M.scored_rows(_scores(spark, root)), ["run_id"])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_curve(M.scored_rows(_scores(spark, root)), ["run_id"])


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.pr_curve(M.scored_rows(_scores(spark, root)), ["run_id"])
