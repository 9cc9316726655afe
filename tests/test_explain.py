import itertools
import math
import random

import numpy as np
from pyspark.ml.classification import  RandomForestClassifier
from pyspark.ml.feature import VectorAssembler


def _forest(spark):
    # Made-up rows: three numeric inputs, a skewed label, uneven weights, repeated rows
    # and rows sitting exactly on round values.
    rng = random.Random(7)
    rows = []
    for i in range(300):
        a, b, c = rng.random(), rng.random(), float(rng.randint(0, 3))
        label = int((a > 0.6 and b < 0.5) or c == 3.0 or rng.random() < 0.05)
        rows.append((f"r{i:03d}", i, a, b, c, label, 1.0 + 2.0 * label))
    rows += [("dup", 1, 0.5, 0.5, 1.0, 0, 1.0)] * 3 + [("edge", 2, 0.0, 1.0, 3.0, 1, 3.0)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, a double, b double, c double, "
                                     "label int, w double")
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="f").transform(df)
    forest = RandomForestClassifier(featuresCol="f", labelCol="label", weightCol="w", numTrees=4, maxDepth=3,
                                    featureSubsetStrategy="all", seed=42).fit(data)
    return df, data, forest


def _value(tree, node, x, known):
    """Path-dependent expectation of one tree given the features in `known`."""
    r = tree[node]
    if r["left"] < 0:
        total = float(np.sum(r["stats"]))
        return float(r["stats"][1]) / total if total > 0 else 0.0
    f, t = int(r["feature"]), float(r["threshold"])
    if f in known:
        return _value(tree, int(r["left"] if x[f] <= t else r["right"]), x, known)
    cover = float(np.sum(r["stats"]))
    return sum(float(np.sum(tree[int(ch)]["stats"])) / cover * _value(tree, int(ch), x, known)
               for ch in (r["left"], r["right"]))


def _brute_force(nodes, x, p):
    trees = [{int(r["node"]): r for r in t.to_dict("records")} for _, t in nodes.groupby("tree")]

    def v(s):
        return sum(_value(tr, 0, x, set(s)) for tr in trees) / len(trees)

    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(p):
            for s in itertools.combinations(others, k):
                wt = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                phi[i] += wt * (v(s + (i,)) - v(s))
    return phi, v(())


def test_shap_importance_ranks_mean_absolute_values(spark, small):
    from leadlens.plans import model_jobs
    shap = model_jobs.tree_shap(spark, small).toPandas()
    ranked = model_jobs.shap_importance(spark, small).toPandas()
    expect = (shap.assign(a=shap["value"].abs()).groupby("feature")["a"].mean().reset_index()
              .sort_values(["a", "feature"], ascending=[False, True]).head(15))
    assert list(ranked.sort_values("rank")["feature"]) == list(expect["feature"])
    assert np.allclose(ranked.sort_values("rank")["mean_abs"], expect["a"])
    assert list(ranked["rank"].sort_values()) == list(range(1, len(expect) + 1))


def test_tree_shap_adds_up_to_the_forest_on_odd_tables(spark, data_dir):
    import os
    from leadlens.plans import model_jobs
    odd = os.path.join(data_dir, "odd")
    shap = model_jobs.tree_shap(spark, odd).toPandas()
    forest = model_jobs.fit_random_forest(spark, odd).filter("part = 'test'").toPandas()
    n_features = shap["feature"].nunique()
    per_key = shap.groupby(["src_file", "line_no"]).agg(total=("value", "sum"), cells=("value", "size"),
                                                         base=("base_value", "first"))
    prob = forest.groupby(["src_file", "line_no"])["probability"].agg(["mean", "size"])
    assert len(per_key) == len(prob)
    joined = per_key.join(prob)
    # A key repeated in the input carries one block of features per copy; compare means.
    assert (joined["cells"] == joined["size"] * n_features).all()
    recon = joined["base"] + joined["total"] / joined["size"]
    assert np.allclose(recon, joined["mean"], atol=1e-6)
    assert shap["value"].notna().all()
