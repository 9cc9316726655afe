"""Ranking metrics, splits and global ranks against brute-force versions."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from leadlens.models import prep as PR
from leadlens.operators import metrics as M
from leadlens.operators.ranking import global_rank


def scored(spark, pairs):
    return spark.createDataFrame([(1, p, y) for p, y in pairs], "g int, p double, y int")


def brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_ap(pairs):
    total_pos = sum(y for _, y in pairs)
    ap, prev_recall = 0.0, 0.0
    for t in sorted({p for p, _ in pairs}, reverse=True):
        sel = [y for p, y in pairs if p >= t]
        recall = sum(sel) / total_pos
        ap += (recall - prev_recall) * sum(sel) / len(sel)
        prev_recall = recall
    return ap


def test_contract_examples(spark):
    pairs = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)]
    auc = M.roc_auc(scored(spark, pairs), ["g"]).first()["roc_auc"]
    ap = M.average_precision(scored(spark, pairs), ["g"]).first()["average_precision"]
    assert abs(auc - 0.75) < 1e-12
    assert abs(ap - 0.8333333333) < 1e-6


def test_metrics_match_brute_force_with_ties(spark):
    rng = random.Random(3)
    pairs = [(round(rng.random(), 1), int(rng.random() < 0.3)) for _ in range(400)]
    df = scored(spark, pairs)
    assert abs(M.roc_auc(df, ["g"]).first()["roc_auc"] - brute_auc(pairs)) < 1e-9
    assert abs(M.average_precision(df, ["g"]).first()["average_precision"] - brute_ap(pairs)) < 1e-9
    curve = {r["threshold"]: r for r in M.roc_curve(df, ["g"]).collect()}
    low = curve[min(curve)]
    assert low["tpr"] == 1.0 and low["fpr"] == 1.0


def test_stratified_split_and_folds_laws(spark):
    rows = [(f"f{i % 3}", i, int(i % 17 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, label int")
    split = PR.stratified_split(df, "label").collect()
    test = [r for r in split if r["part"] == "test"]
    assert len(test) == 200
    for c in (0, 1):
        n = sum(1 for r in rows if r[2] == c)
        t = sum(1 for r in test if r["label"] == c)
        assert abs(t - 0.2 * n) <= 1
    again = PR.stratified_split(df.repartition(7).orderBy(F.rand(5)), "label").collect()
    assert {(r["src_file"], r["line_no"], r["part"]) for r in again} == \
        {(r["src_file"], r["line_no"], r["part"]) for r in split}
    folds = PR.stratified_folds(df, "label").groupBy("label", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == c]
        assert max(sizes) - min(sizes) <= 1


def test_global_rank_equals_full_sort(spark):
    rng = random.Random(11)
    # Odd rows included: null names and many equal scores.
    rows = [(rng.choice(["ab", "ac", "b", "abc"]) + str(i) if i % 9 else None, float(rng.randint(0, 5)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "company string, s double")
    got = [(r["company"], r["s"]) for r in global_rank(df, [("s", True)], "company").orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert [w[1] for w in want] == [g[1] for g in got]
    assert [w[0] for w in want] == [g[0] for g in got]


def test_ranks_when_most_rows_share_a_score_and_the_start_of_a_name(spark):
    rows = [(g, 50.0 if i % 10 else float(i), f"Company {i:04}") for g in ("x", "y") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, s double, company string").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", False)  # would merge the small partitions
    try:
        ranked = global_rank(df, [("s", True)], "company", within=["g"]).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for g in ("x", "y"):
        got = [r.company for r in sorted((r for r in ranked if r.g == g), key=lambda r: r["rank"])]
        assert got == [c for _, _, c in sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))]
        assert sorted(r["rank"] for r in ranked if r.g == g) == list(range(1, 2001))
    assert max(Counter(r.part for r in ranked).values()) < 1500


def test_score_shares_sum_to_one_and_hold_the_edges(spark):
    rows = [("a", 0.0), ("a", 12.5), ("a", 100.0), ("a", 99.9), ("b", 50.0)]
    got = {r.group: r for r in M.score_shares(spark.createDataFrame(rows, "group string, score double"), ["group"], "score").collect()}
    assert {i: v for i, v in enumerate(got["a"].shares) if v} == {0: 0.25, 3: 0.25, 23: 0.5}
    assert got["b"].shares[12] == 1.0 and got["b"].whisker_low == got["b"].median == 50.0
    assert (got["a"].q1, got["a"].median) == (9.375, 56.2)


def test_piled_up_scores_spread_over_buckets(spark):
    # Nearly all probabilities lie close to zero, as those of a model of rare events do.
    rng = random.Random(5)
    pairs = [(rng.random() ** 30, int(rng.random() < 0.1)) for _ in range(1500)] + [(0.5, 1)] * 50
    assert abs(M.roc_auc(scored(spark, pairs), ["g"]).first()["roc_auc"] - brute_auc(pairs)) < 1e-9
    points = M.score_points(scored(spark, pairs), [], buckets=16).orderBy(F.desc("s")).collect()
    for r in points[::100]:
        assert r.tp == sum(y for p, y in pairs if p >= r.s) and r.fp == sum(1 - y for p, y in pairs if p >= r.s)
