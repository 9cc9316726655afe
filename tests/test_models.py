"""Model preparation and PU scores on the smallest landed dataset."""

import random

from pyspark.sql import functions as F

from leadlens.models import learners as L
from leadlens.models import prep as PR
from leadlens.models import unsupervised as U
from leadlens.plans import model_jobs


def test_class_weights(spark):
    rows = [("f", i, int(i < 10)) for i in range(100)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, converted int")
    got = {r["label"]: r for r in PR.class_weights(df).collect()}
    assert got[0]["n"] == 90 and abs(got[0]["balanced_weight"] - 100 / 180) < 1e-12
    assert got[1]["boost_weight"] == 9.0 and got[0]["boost_weight"] == 1.0


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert PR.exact_medians(df, ["x"])["x"] == 2.5


def test_standardized_columns_have_zero_mean(spark, small):
    z = model_jobs.standardize_features(spark, small)
    n = len(z.first()["z"])
    stats = z.agg(*[F.avg(F.col("z")[i]).alias(f"m{i}") for i in range(n)]).first()
    assert all(abs(stats[f"m{i}"]) < 1e-9 for i in range(n))


def test_similarity_and_isolation_ranges(spark, small):
    sim = model_jobs.centroid_similarity(spark, small)
    lo, hi = sim.agg(F.min("similarity"), F.max("similarity")).first()
    assert abs(lo) < 1e-9 and abs(hi - 100.0) < 1e-9
    iso = model_jobs.isolation_score(spark, small)
    lo, hi = iso.agg(F.min("isolation_score"), F.max("isolation_score")).first()
    assert abs(lo) < 1e-9 and abs(hi - 100.0) < 1e-9


def test_isolation_far_rows_score_lower(spark):
    # Positives cluster near the origin; one made-up far row is unlabeled.
    rows = [("f", i, float(i % 5) / 10, float(i % 3) / 10, 1) for i in range(60)]
    rows += [("f", 100, 50.0, -40.0, 0), ("f", 101, 0.2, 0.1, 0)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, a double, b double, confirmed_label int")
    out = {r["line_no"]: r["isolation_score"] for r in U.isolation_score(df, ["a", "b"], n_trees=50).collect()}
    assert out[100] < out[101]


def test_proxy_negatives_keep_all_positives(spark, small):
    proxy = model_jobs.proxy_negatives(spark, small)
    feats = model_jobs.feature_table(spark, small)
    assert proxy.filter("label = 1").count() == feats.filter("confirmed_label = 1").count()


def test_reason_codes_order(spark):
    # Made-up prospects for the test.
    rows = [(1, "CEO", " Financial Services ", 300, "Slack", "US", True),
            (2, None, None, 0, "  ", None, None),
            (3, "Analyst", "Gaming", 20, None, "France", False)]
    df = spark.createDataFrame(rows, "prospect_id bigint, job_title string, industry string, company_size bigint, "
                                     "platform string, region string, is_competitor_customer boolean")
    got = {r["prospect_id"]: r["reasons"] for r in model_jobs.reason_codes_of(df).collect()}
    assert got[1] == ["sen_c_suite", "ind_top", "size_sweet_spot", "platform_given", "region_given",
                      "competitor_customer"]
    assert got[2] == ["sen_unknown", "ind_low"]
    assert got[3] == ["sen_ic", "ind_low", "size_small", "region_given"]


def test_fit_does_not_depend_on_partitioning(spark):
    rng = random.Random(1)
    rows = [("f", i, rng.random(), rng.random()) for i in range(600)]
    table = spark.createDataFrame([(*r, int(r[2] + rng.random() > 1)) for r in rows], "src_file string, line_no long, a double, b double, label int")
    learner = L.Learner("forest", "forest", {"numTrees": 8, "maxDepth": 4}, "balanced")
    found = []
    for parts in (1, 7):
        model = L.fit_scorer(table.repartition(parts, "b"), ["a", "b"], "label", learner)
        found.append([r.probability for r in L.positive_probability(model, table).orderBy("line_no").collect()])
    assert max(abs(a - b) for a, b in zip(*found)) < 1e-9


def test_saved_model_scores_prospects_alike(spark, small, tmp_path):
    data, names, _ = model_jobs._lead_data(spark, small, "v1")
    assert "competitor_customer" not in names
    model = L.fit_scorer(data, names, "label", L.learner("v1", "logistic"))
    model.write().overwrite().save(str(tmp_path / "model"))
    loaded = {r.prospect_id: r.icp_score for r in model_jobs.score_prospects(spark, small, str(tmp_path / "model")).collect()}
    direct = L.positive_probability(model, model_jobs.prospect_features(spark.read.parquet(f"{small}/prospects.parquet")))
    assert all(abs(loaded[r.prospect_id] - 100 * r.probability) <= 0.0501 for r in direct.collect())


def test_quantile_is_exact(spark):
    rng = random.Random(2)
    values = [rng.random() ** 9 for _ in range(3000)] + [0.5] * 500
    table = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for rank in (0, 17, 2999, 3499):
        assert PR.order_statistic(table, "v", rank, most=10) == ordered[rank]
    assert PR.quantile(spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "v double"), "v", 0.75) == 3.0


def test_every_positive_can_enter_every_tree(spark):
    rows = [("f", i, float(i % 50), 1) for i in range(3000)]
    table = spark.createDataFrame(rows, "src_file string, line_no long, x double, confirmed_label int")
    scored = U.isolation_score(table, ["x"], n_trees=5, max_samples=4)
    low, high = scored.agg(F.min("isolation_score"), F.max("isolation_score")).first()
    assert scored.count() == 3000 and low == 0 and high == 100


def test_trees_on_many_rows_are_fitted_on_different_ones(spark, monkeypatch):
    rng = random.Random(3)
    drawn = [(rng.randrange(2), rng.randrange(3), rng.random() ** 3) for _ in range(4000)]
    rows = [("f", i, float(a), float(b), size, int(a + b + size + rng.random() > 2)) for i, (a, b, size) in enumerate(drawn)]
    table = spark.createDataFrame(rows, "src_file string, line_no long, a double, b double, size double, label int")
    names, boosting = ["a", "b", "size"], L.Learner("boosting", "gbt", {"maxIter": 5, "stepSize": 0.3, "maxDepth": 3}, "boost")
    forest = L.Learner("forest", "forest", {"numTrees": 150, "maxDepth": 4}, "balanced")

    def scores(learner, features):
        found = L.positive_probability(L.fit_scorer(table, features, "label", learner), table).orderBy("line_no").collect()
        return [r.probability for r in found]

    apart = {"exact": scores(boosting, names[:2]), "boosting": scores(boosting, names), "forest": scores(forest, names)}
    monkeypatch.setattr(L, "ROWS_APART", 1000)
    ready = L.prepare(table, names, "label", forest)
    stage, single = L.join_equal(ready, 3, drawn=False)
    assert single.count() <= 2 * 2 * 3 * L.LEVELS and single.agg(F.sum("n")).first()[0] == 4000
    packs = L.join_equal(ready, 3, drawn=True)[1]
    assert packs.agg(F.round(F.sum("n"), 6), F.max("n")).first()[:] == (4000.0, 4.0) and packs.count() >= 1000
    # Rows are scored by the levels that the trees know.
    assert stage.transform(table).select("_x_2").distinct().count() <= L.LEVELS

    def apart_by(a, b):
        return sum(abs(x - y) for x, y in zip(a, b)) / len(a)

    assert max(abs(x - y) for x, y in zip(apart["exact"], scores(boosting, names[:2]))) < 1e-9
    assert apart_by(apart["boosting"], scores(boosting, names)) < 0.02 and apart_by(apart["forest"], scores(forest, names)) < 0.02


def test_clusters_do_not_depend_on_how_rows_are_stored(spark):
    drawn = random.Random(3)
    rows = [([drawn.random(), drawn.random()],) for _ in range(300)]
    one = spark.createDataFrame(rows, "z array<double>")
    centres = [U.kmeans_best(df, 3, starts=1).clusterCenters() for df in (one.coalesce(1), one.repartition(7), one.orderBy(F.desc("z")))]
    for other in centres[1:]:
        assert all(abs(a - b) < 1e-9 for x, y in zip(centres[0], other) for a, b in zip(x, y))


def test_repeated_rows_weigh_as_many(spark):
    rows = [([0.0],)] * 9 + [([1.0],)] + [([10.0],)] * 2
    centres = sorted(float(c[0]) for c in U.kmeans_best(spark.createDataFrame(rows, "z array<double>"), 2, starts=3).clusterCenters())
    assert abs(centres[0] - 0.1) < 1e-9 and abs(centres[1] - 10) < 1e-9


def test_customer_segments_work_out_leads_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [("f", i, i % 2, i % 5, float(i % 7) * 100) for i in range(40)]
    leads = spark.createDataFrame(rows, "src_file string, line_no long, converted int, seniority_score int, company_size double")
    monkeypatch.setattr(model_jobs, "feature_table", lambda *_: leads.mapInPandas(count, leads.schema))
    got = model_jobs.customer_segments(spark, "").groupBy("k").agg(F.sum("n").alias("n")).collect()
    assert {r.k: r.n for r in got} == {2: 20, 3: 20}
    assert seen.value == 40
