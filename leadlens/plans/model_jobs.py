"""Model jobs: preparation, supervised scorers, PU ensemble, evaluation and explanation.

Every job reads the landed tables of one dataset folder, builds the feature table it
needs, and fits on Spark. Fold and hold-out fits of one job are submitted from a small
thread pool, so their Spark jobs share the cluster instead of running one after another.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import rules as R
from leadlens.functions.text import round_half_even, strip_ws
from leadlens.models import explain as EX
from leadlens.models import learners as L
from leadlens.models import prep as PR
from leadlens.models import unsupervised as U
from leadlens.models.oversample import smote
from leadlens.operators import churn as CH
from leadlens.operators import features as FT
from leadlens.operators import metrics as M
from leadlens.operators.history import worth_approaching
from leadlens.plans.pipeline import feature_table, flat_leads, unenriched_features
from leadlens.session import materialize, shared_folder, stored
from leadlens.sources.sinks import write_ranked_scores, write_stage_table
from leadlens.sources.tables import read_table

KEY = ["src_file", "line_no"]
IMPUTED = ["company_size", "days_engaged", "days_since_last_contact", "sale_stage_score", "payment_2024_clean",
           "payment_2023_clean"]
IDENTITY = ["company", "job_title", "industry", "platform", "region", "outcome_class"]
PARALLEL_FITS = 8


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _pool(fn, items):
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as ex:
        return list(ex.map(fn, items))


# ---------------------------------------------------------------- preparation
def impute_features(spark: SparkSession, root: str, strategy: str = "median") -> DataFrame:
    feats = stored(feature_table(spark, root).select(*KEY, *IMPUTED))
    medians = PR.exact_medians(feats, IMPUTED) if strategy == "median" else None
    values = PR.impute_exprs(IMPUTED, medians)
    return feats.select(*KEY, *[values[c].alias(c) for c in IMPUTED])


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    feats, names = _v3(spark, root)
    out, _ = PR.z_array(feats, names)
    return out.select(*KEY, "z")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return PR.class_weights(flat_leads(spark, root), "converted")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    # Key and label are the flat leads' own: no enrichment is needed.
    feats = flat_leads(spark, root).select(*KEY, F.col("converted").alias("label"))
    return PR.stratified_split(feats, "label").select(*KEY, "label", "part")


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Scaled firmographic features of all leads, with synthetic converted leads until both classes are equal in number."""
    feats = feature_table(spark, root)
    names = FT.feature_names(feats, "v1")
    feats = stored(feats.select(*KEY, *names, F.col("converted").cast("int").alias("label")))
    scaled, _ = PR.z_array(feats, names, medians=PR.exact_medians(feats, names), out="features")
    return smote(scaled)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    # Key and label are the flat leads' own: no enrichment is needed.
    feats = flat_leads(spark, root).select(*KEY, F.col("converted").alias("label"))
    return PR.stratified_folds(feats, "label").select(*KEY, "label", "fold")


# ---------------------------------------------------------------- supervised scorers
def _lead_data(spark: SparkSession, root: str, feature_set: str,
               with_competitor: bool = False) -> tuple[DataFrame, list[str], str]:
    """(rows with key, identity, features, label and part; feature names; label column).

    `with_competitor` adds the optional competitor flag to the feature table and its features.
    """
    if feature_set in ("v2", "eval"):
        feats = unenriched_features(spark, root, feature_set)
    else:
        feats = feature_table(spark, root, with_competitor=with_competitor)
    names = FT.feature_names(feats, feature_set, with_competitor=with_competitor)
    label = FT.LABELS[feature_set]
    extra = [c for c in IDENTITY + ["sale_stage_raw", "company_size_range", "seniority_label", "job_function",
                                    "industry_type"] if c in feats.columns and c not in names]
    data = stored(feats.select(*KEY, *extra, *names, F.col(label).cast("int").alias("label")))
    return _persist(PR.stratified_split(data, "label")), names, "label"


def _fit_and_score(data: DataFrame, names: list[str], lrn: L.Learner):
    model = L.fit_scorer(data.filter(F.col("part") == "train"), names, "label", lrn)
    return model, L.positive_probability(model, data)


def _single_model(spark, root, feature_set, preset, name) -> DataFrame:
    data, names, _ = _lead_data(spark, root, feature_set)
    _, scored = _fit_and_score(data, names, L.learner(preset, name))
    return scored.select(*KEY, "part", "probability")


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "v1", "v1", "logistic")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "v1", "v1", "random_forest")


def fit_weighted_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "v1", "v1", "weighted_boosting")


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "lead", "lead", "gradient_boosting")


def fit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "lead", "lead", "naive_bayes")


def _metrics_row(scored: DataFrame, one_class_auc: float = 0.0, one_class_ap_prevalence: bool = False) -> dict:
    """ROC-AUC, average precision, F1 and Brier of one model's scored rows (p, y), as numbers.

    Each metric is its own small distributed job over one model's predictions; only the
    four numbers reach the driver, so stacking many fits never builds one giant plan.
    """
    auc = M.roc_auc(scored, [], one_class=one_class_auc).first()
    ap = M.average_precision(scored, [], one_class_prevalence=one_class_ap_prevalence).first()
    f1 = M.confusion_f1(scored, []).first()
    br = M.brier_score(scored, []).first()
    return {"roc_auc": auc["roc_auc"], "average_precision": ap["average_precision"], "f1": f1["f1"],
            "brier": br["brier"]}


def _fit_all(data: DataFrame, names: list[str], preset: str, one_class_auc: float = 0.0,
             one_class_ap_prevalence: bool = False):
    """Fit every learner of a preset on the train part and measure it on the test part.

    Returns the fitted models and a small table of hold-out metrics (one row per model).
    """
    learners = L.CANDIDATES[preset]

    train = data.filter(F.col("part") == "train")
    kinds = {(lrn.scaled, lrn.oversample): lrn for lrn in learners}
    ready = dict(zip(kinds, _pool(lambda lrn: L.prepare(train, names, "label", lrn), kinds.values())))

    def run(lrn):
        model = L.fit_prepared(ready[lrn.scaled, lrn.oversample], lrn)
        test = L.positive_probability(model, data.filter(F.col("part") == "test")).select(
            F.col("probability").alias("p"), F.col("label").alias("y"))
        test = _persist(test)
        try:
            return model, _metrics_row(test, one_class_auc, one_class_ap_prevalence)
        finally:
            test.unpersist()

    fitted = _pool(run, learners)
    spark = data.sparkSession
    rows = [(lrn.name, m["roc_auc"], m["average_precision"], m["f1"], m["brier"])
            for lrn, (_, m) in zip(learners, fitted)]
    metrics = spark.createDataFrame(rows, "model string, roc_auc double, average_precision double, f1 double, "
                                          "brier double")
    return {lrn.name: mdl for lrn, (mdl, _) in zip(learners, fitted)}, metrics


def _pick_best(metrics: DataFrame, preset: str, by: str) -> str:
    """Highest metric, the first listed model on ties (a handful of rows reach the driver)."""
    order = [lrn.name for lrn in L.PRESETS[preset]]
    rows = {r["model"]: r[by] for r in metrics.select("model", by).collect()}
    return max(order, key=lambda n: (rows.get(n) if rows.get(n) is not None else -1.0, -order.index(n)))


def _cv_scores(data: DataFrame, names: list[str], preset: str, folds: int = 5,
               one_class: float = 0.0) -> DataFrame:
    """Per model and fold: ROC-AUC of a model fitted on the other folds.

    Imputation, scaling and oversampling are fitted once for each fold and kind of learner. All boosted models of all folds
    are fitted together, beside the others, and all predictions are rated in one pass.
    """
    folded = _persist(PR.stratified_folds(data.drop("part"), "label", k=folds))
    kinds = {(lrn.scaled, lrn.oversample): lrn for lrn in L.CANDIDATES[preset]}
    tasks = [(kind, k) for kind in kinds for k in range(folds)]
    ready = dict(zip(tasks, _pool(lambda t: L.prepare(folded.filter(F.col("fold") != t[1]), names, "label", kinds[t[0]]), tasks)))

    def scored(task):
        lrn, k = task
        held = L.positive_probability(L.fit_prepared(ready[(lrn.scaled, lrn.oversample), k], lrn), folded.filter(F.col("fold") == k))
        return materialize(held.select(F.lit(lrn.name).alias("model"), F.lit(k).alias("fold"), F.col("probability").alias("p"), F.col("label").alias("y")))

    def boosted(kind):
        parts = {k: ready[kind, k] for k in range(folds)}
        learners = [lrn for lrn in L.CANDIDATES[preset] if lrn.algo == "gbt" and (lrn.scaled, lrn.oversample) == kind]
        return L.boosted_folds(parts, learners, folded, len(names)).withColumnRenamed("group", "fold")

    with ThreadPoolExecutor(max_workers=2) as beside:
        together = [beside.submit(boosted, kind) for kind in kinds if any(lrn.algo == "gbt" and (lrn.scaled, lrn.oversample) == kind for lrn in L.CANDIDATES[preset])]
        single = _pool(scored, [(lrn, k) for lrn in L.CANDIDATES[preset] if lrn.algo != "gbt" for k in range(folds)])
        held = reduce(DataFrame.unionByName, single + [t.result() for t in together])
    rated = materialize(M.roc_auc(held, ["model", "fold"], one_class=one_class).select("model", "fold", "roc_auc"))
    folded.unpersist()
    return rated


def _cv_table(per_fold: DataFrame) -> DataFrame:
    summary = per_fold.groupBy("model").agg(F.avg("roc_auc").alias("mean_auc"),
                                            F.stddev_pop("roc_auc").alias("std_auc"))
    rows = per_fold.select("model", F.col("fold").cast("int"), "roc_auc", F.lit(None).cast("double").alias("mean_auc"),
                           F.lit(None).cast("double").alias("std_auc"))
    return rows.unionByName(summary.select("model", F.lit(None).cast("int").alias("fold"),
                                           F.lit(None).cast("double").alias("roc_auc"), "mean_auc", "std_auc"))


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    data, names, _ = _lead_data(spark, root, "lead")
    return _cv_table(_cv_scores(data, names, "lead"))


# Version: preset and feature set, and the hold-out metric that picks the best model.
PICKED_BY = {"lead": "roc_auc", "v1": "average_precision", "v2": "average_precision"}


def _leaderboard(data: DataFrame, names: list[str], version: str):
    """Fitted models of a version, their metrics as a table, and the name of the best."""
    with ThreadPoolExecutor(max_workers=2) as both:
        folds = both.submit(_cv_scores, data, names, version)
        models, hold = _fit_all(data, names, version)
        cv = folds.result().groupBy("model").agg(F.avg("roc_auc").alias("cv_auc_mean"), F.stddev_pop("roc_auc").alias("cv_auc_std"))
    best = _pick_best(hold, version, PICKED_BY[version])
    table = hold.join(cv, "model", "left").select("model", "roc_auc", "average_precision", "f1", "brier", "cv_auc_mean", "cv_auc_std",
                                                  (F.col("model") == best).alias("is_best"))
    return models, table, best


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out and cross-validated metrics of the six lead models."""
    data, names, _ = _lead_data(spark, root, "lead")
    _, table, _ = _leaderboard(data, names, "lead")
    data.unpersist()
    return table


def icp_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The same for the candidates of both ICP scorers, firmographic (v1) and problem-fit (v2)."""
    parts = []
    for version in ("v1", "v2"):
        data, names, _ = _lead_data(spark, root, version)
        parts.append(_leaderboard(data, names, version)[1].select(F.lit(version).alias("version"), "*").drop("brier"))
        data.unpersist()
    return parts[0].unionByName(parts[1])


def _scored_best(spark, root, version):
    data, names, _ = _lead_data(spark, root, version)
    models, metrics = _fit_all(data, names, version)
    return SCORES[version](L.positive_probability(models[_pick_best(metrics, version, PICKED_BY[version])], data))


def _percent() -> Column:
    return F.least(F.greatest(round_half_even(F.col("probability") * 100.0, 1), F.lit(0.0)), F.lit(100.0))


def _lead_scores(scored: DataFrame) -> DataFrame:
    return scored.select(*KEY, *IDENTITY[:5], "outcome_class", "sale_stage_raw", _percent().alias("lead_score")) \
        .withColumn("score_tier", R.lead_tier("lead_score"))


def _icp(scored: DataFrame, score_col: str, tier_col: str) -> DataFrame:
    return scored.withColumn(score_col, _percent()).withColumn(tier_col, R.icp_tier(score_col))


def _firmographic_scores(scored: DataFrame) -> DataFrame:
    return _icp(scored, "icp_score", "icp_tier").select(*KEY, *IDENTITY, "icp_score", "icp_tier")


def _problem_fit_scores(scored: DataFrame) -> DataFrame:
    return _icp(scored, "icp_v2_score", "icp_v2_tier").select(
        *KEY, "company", "job_title", "industry", "company_size_range", "outcome_class", "job_function", "seniority_label",
        "industry_type", "icp_v2_score", "icp_v2_tier")


SCORES = {"lead": _lead_scores, "v1": _firmographic_scores, "v2": _problem_fit_scores}
SCORE_COLUMN = {"lead": "lead_score", "v1": "icp_score", "v2": "icp_v2_score"}


def train_lead_scorer(spark: SparkSession, root: str) -> DataFrame:
    """Six lead models; the best by hold-out ROC-AUC scores and tiers every lead."""
    return _scored_best(spark, root, "lead")


def firmographic_icp_scores(spark: SparkSession, root: str) -> DataFrame:
    """Three v1 models; the best by hold-out average precision gives every lead an ICP score."""
    return _scored_best(spark, root, "v1")


def problem_fit_icp_scores(spark: SparkSession, root: str) -> DataFrame:
    """Three v2 models on persona and firm features; the best by hold-out average precision scores every lead."""
    return _scored_best(spark, root, "v2")


def run_scorer(spark: SparkSession, root: str, out_dir: str, version: str = "lead") -> dict[str, str]:
    """Train a version's models; save them all, their leaderboard, and of the best one the scores, best leads
    first, what each feature adds to them, and the 15 features that move them most.

    Both ICP versions also write the leads worth approaching; v1 adds a scorecard of its logistic model and customer segments.
    """
    data, names, _ = _lead_data(spark, root, version)
    models, table, best = _leaderboard(data, names, version)
    for name, model in models.items():
        model.write().overwrite().save(f"{out_dir}/models/{name}")
    column = SCORE_COLUMN[version]
    scores = write_ranked_scores(SCORES[version](L.positive_probability(models[best], data)), f"{out_dir}/scores", column)
    attributions = write_stage_table(_explained(data, names, models[best], best), f"{out_dir}/attributions")
    out = {"best_model": f"{out_dir}/models/{best}", "leaderboard": write_stage_table(table, f"{out_dir}/leaderboard"), "scores": scores,
           "attributions": attributions, "top_features": write_stage_table(_strongest(spark.read.parquet(attributions)), f"{out_dir}/top_features")}
    if version in ("v1", "v2"):
        outreach = spark.read.parquet(scores).where(worth_approaching(version, column))
        out["outreach_list"] = write_ranked_scores(outreach, f"{out_dir}/outreach_list", column)
    if version == "v1":
        out["scorecard"] = write_stage_table(_scorecard(spark, names, models["logistic"]), f"{out_dir}/scorecard")
        out["customer_segments"] = write_stage_table(customer_segments(spark, root), f"{out_dir}/customer_segments")
    data.unpersist()
    return out


def model_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out and five-fold metrics of the eval presets, without synthetic rows."""
    data, names, _ = _lead_data(spark, root, "eval")
    _, hold = _fit_all(data, names, "eval", one_class_auc=0.5, one_class_ap_prevalence=True)
    cv = _cv_scores(data, names, "eval", one_class=0.5).groupBy("model").agg(
        F.avg("roc_auc").alias("cv_auc_mean"), F.stddev_pop("roc_auc").alias("cv_auc_std"))
    return hold.join(cv, "model", "left").select(
        "model", "roc_auc", F.col("average_precision").alias("pr_auc"), "f1", "cv_auc_mean", "cv_auc_std")


def evaluation_curves(spark: SparkSession, root: str) -> DataFrame:
    """ROC and precision-recall points of the eval presets on hold-out leads, one row per distinct probability."""
    data, names, _ = _lead_data(spark, root, "eval")

    def scored(lrn):
        test = _fit_and_score(data, names, lrn)[1].filter(F.col("part") == "test")
        return test.select(F.lit(lrn.name).alias("model"), F.col("probability").alias("p"), F.col("label").alias("y"))

    points = M.score_points(materialize(reduce(DataFrame.unionByName, _pool(scored, L.PRESETS["eval"]))), ["model"])
    tp, fp = F.col("tp"), F.col("fp")
    return points.select("model", F.col("s").alias("threshold"), tp.cast("bigint"), fp.cast("bigint"), F.try_divide(tp, F.col("P")).alias("tpr"),
                         F.try_divide(fp, F.col("N")).alias("fpr"), (tp / (tp + fp)).alias("precision"), (F.col("P") / (F.col("P") + F.col("N"))).alias("prevalence"))


def run_evaluation(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the metrics of the evaluated models, their ROC and precision-recall points, and the learning curve."""
    tables = {"report": model_evaluation_report, "curves": evaluation_curves, "learning_curve": learning_curve}
    return {name: write_stage_table(job(spark, root), f"{out_dir}/{name}") for name, job in tables.items()}


LEARNING_FRACTIONS = [0.2, 0.36, 0.52, 0.68, 0.84, 1.0]


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Train and validation ROC-AUC of the eval forest on nested prefixes of each training fold."""
    data, names, _ = _lead_data(spark, root, "eval")
    ordered = _persist(PR.stratified_folds(data.drop("part"), "label", k=5))
    lrn = L.learner("eval", "random_forest")
    # Seeded order of each training fold: a distributed rank by hash, so the nested
    # prefixes are exact row counts without a global sort in one task.
    trains = {}
    for k in range(5):
        train = ordered.filter(F.col("fold") != k).withColumn("_all", F.lit(0))
        trains[k] = _persist(PR.rank_in_class(train, "_all", seed=7).drop("_all", "_h"))
    sizes_k = {k: trains[k].count() for k in range(5)}
    tasks = [(frac, k) for frac in LEARNING_FRACTIONS for k in range(5)]

    def run(task):
        frac, k = task
        m = max(2, int(round(frac * sizes_k[k])))
        subset = trains[k].filter(F.col("_rank") <= m)
        model = L.fit_scorer(subset, names, "label", lrn)
        tr = L.positive_probability(model, subset).select(F.lit("train").alias("side"), "probability", "label")
        va = L.positive_probability(model, ordered.filter(F.col("fold") == k)) \
            .select(F.lit("val").alias("side"), "probability", "label")
        train_auc = M.roc_auc(tr.select(F.col("probability").alias("p"), F.col("label").alias("y")), [],
                              one_class=0.5).first()["roc_auc"]
        val_auc = M.roc_auc(va.select(F.col("probability").alias("p"), F.col("label").alias("y")), [],
                            one_class=0.5).first()["roc_auc"]
        return float(frac), k, float(m), train_auc, val_auc

    results = _pool(run, tasks)
    per_fit = spark.createDataFrame(results, "fraction double, fold int, n double, train_auc double, "
                                             "val_auc double")
    g = per_fit.groupBy("fraction").agg(
        F.avg("n").alias("n_train"), F.avg("train_auc").alias("train_auc_mean"),
        F.stddev_pop("train_auc").alias("train_auc_std"), F.avg("val_auc").alias("val_auc_mean"),
        F.stddev_pop("val_auc").alias("val_auc_std"))
    return g.select("fraction", "n_train", "train_auc_mean", "train_auc_std", "val_auc_mean", "val_auc_std")


# ---------------------------------------------------------------- explanation
def _v1_logistic(spark, root):
    data, names, _ = _lead_data(spark, root, "v1")
    model = L.fit_scorer(data.filter(F.col("part") == "train"), names, "label", L.learner("v1", "logistic"))
    return data, names, model


def logistic_scorecard(spark: SparkSession, root: str) -> DataFrame:
    _, names, model = _v1_logistic(spark, root)
    return _scorecard(spark, names, model)


def _scorecard(spark: SparkSession, names: list[str], model: PipelineModel) -> DataFrame:
    """Coefficients of a fitted logistic model, largest first."""
    coefs = [float(v) for v in L.classifier(model).coefficients.toArray()]
    rows = spark.createDataFrame(list(zip(names, coefs)), "feature string, weight double")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("weight").desc(), F.col("feature"))
    # One row per feature (a few dozen): a single-partition window is bounded here.
    return rows.select("feature", "weight",
                       F.when(F.col("weight") > 0, "positive").when(F.col("weight") < 0, "negative")
                       .otherwise("neutral").alias("direction"),
                       (F.abs("weight") > 0.05).alias("shown"), F.row_number().over(w).cast("int").alias("rank"))


def linear_shap(spark: SparkSession, root: str) -> DataFrame:
    """coefficient x (scaled value - background mean of the scaled value) per test lead and feature."""
    data, names, model = _v1_logistic(spark, root)
    coefs = [float(v) for v in L.classifier(model).coefficients.toArray()]
    prepared = model.stages[0].transform(data)
    xs = [f"_x_{i}" for i in range(len(names))]
    bg = prepared.filter(F.col("part") == "train").agg(*[F.avg(x).alias(x) for x in xs]).first()
    test = prepared.filter(F.col("part") == "test")
    vals = [F.struct(F.lit(n).alias("feature"), (F.lit(c) * (F.col(x) - F.lit(float(bg[x] or 0.0)))).alias("value"))
            for n, c, x in zip(names, coefs, xs)]
    return test.select(*KEY, F.inline(F.array(*vals)))


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Exact path-dependent Shapley values of the v1 forest's probability per test lead and feature."""
    data, names, _ = _lead_data(spark, root, "v1")
    model = L.fit_scorer(data.filter(F.col("part") == "train"), names, "label", L.learner("v1", "random_forest"))
    test = model.stages[0].transform(data.filter(F.col("part") == "test"))
    inputs = [f"_x_{i}" for i in range(len(names))]
    return EX.tree_shap(test, KEY, inputs, names, L.classifier(model))


def _explained(data: DataFrame, names: list[str], model: PipelineModel, name: str) -> DataFrame:
    """What each feature adds to a fitted model's output, per test lead."""
    fitted, inputs = L.classifier(model), [f"_x_{i}" for i in range(len(names))]
    prepared = model.stages[0].transform(L.positive_probability(model, data))
    test, key = prepared.filter(F.col("part") == "test"), [*KEY, "probability"]
    if isinstance(fitted, (RandomForestClassificationModel, GBTClassificationModel)):
        values = EX.tree_shap(test, key, inputs, names, fitted)
    else:
        values = EX.additive_terms(test, prepared.filter(F.col("part") == "train"), key, inputs, names, fitted)
    scale = "probability" if isinstance(fitted, RandomForestClassificationModel) else "log_odds"
    return values.select(*KEY, "feature", F.lit(name).alias("model"), F.lit(scale).alias("scale"), "value", "base_value", "probability")


def explain_best_model(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature moved each test lead's score under the best of the six lead models.

    Values add up, with the base value, to the probability of a forest and to the log-odds of any other model.
    """
    data, names, _ = _lead_data(spark, root, "lead")
    models, metrics = _fit_all(data, names, "lead")
    best = _pick_best(metrics, "lead", PICKED_BY["lead"])
    return _explained(data, names, models[best], best)


def shap_importance(spark: SparkSession, root: str, top: int = 15) -> DataFrame:
    """Features ranked by mean absolute Shapley value over the test leads (the top `top`)."""
    return _strongest(tree_shap(spark, root), top)


def _strongest(values: DataFrame, top: int = 15) -> DataFrame:
    from pyspark.sql import Window
    per_feature = values.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    # One row per feature (a few dozen) after the aggregate: a single-partition window is bounded here.
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    ranked = per_feature.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs")
    return ranked.filter(F.col("rank") <= top)


# ---------------------------------------------------------------- PU ensemble
def _v3(spark: SparkSession, root: str, *more: str) -> tuple[DataFrame, list[str]]:
    """Features and label of the positive-unlabeled models, with `more` columns of the feature table; and the features' names."""
    feats = feature_table(spark, root)
    names = FT.feature_names(feats, "v3")
    return stored(feats.select(*dict.fromkeys([*KEY, "confirmed_label", *names, *more]))), names


def centroid_similarity(spark: SparkSession, root: str) -> DataFrame:
    feats, names = _v3(spark, root)
    return U.centroid_similarity(feats, names).select(*KEY, "similarity", "similarity_score")


def proxy_negatives(spark: SparkSession, root: str) -> DataFrame:
    feats, names = _v3(spark, root)
    return U.proxy_negatives(U.centroid_similarity(feats, names)).select(*KEY, "similarity", "label")


def _pu_forest(spark: SparkSession, root: str, *more: str):
    feats, names = _v3(spark, root, *more)
    sim = _persist(U.centroid_similarity(feats, names))
    train = U.proxy_negatives(sim)
    model = L.fit_scorer(train, names, "label", L.learner("v3", "random_forest"), impute="zero")
    return sim, names, model


def pu_score(spark: SparkSession, root: str) -> DataFrame:
    sim, names, model = _pu_forest(spark, root)
    scored = stored(L.positive_probability(model, sim.select(*KEY, *names), "pu_raw").select(*KEY, "pu_raw"))
    return PR.minmax_rescale(scored, "pu_raw", "pu_score").select(*KEY, "pu_score")


def forest_importance(spark: SparkSession, root: str) -> DataFrame:
    _, names, model = _pu_forest(spark, root)
    return _importance(spark, names, model)


def _importance(spark: SparkSession, names: list[str], model: PipelineModel) -> DataFrame:
    """The 12 features on which a fitted forest relies most."""
    imp = [float(v) for v in L.classifier(model).featureImportances.toArray()]
    rows = spark.createDataFrame(list(zip(names, imp)), "feature string, importance double")
    from pyspark.sql import Window
    med = rows.agg(F.percentile("importance", 0.5).alias("_med"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    # One row per v3 feature (24 rows): the window and cross join are bounded.
    ranked = rows.crossJoin(med).select("feature", "importance", (F.col("importance") > F.col("_med"))
                                        .alias("above_median"), F.row_number().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= 12).select("rank", "feature", "importance", "above_median")


def isolation_score(spark: SparkSession, root: str) -> DataFrame:
    feats, names = _v3(spark, root)
    return U.isolation_score(feats, names).select(*KEY, "isolation_score")


def pu_ensemble_icp_scores(spark: SparkSession, root: str) -> DataFrame:
    """0.4 similarity + 0.4 PU forest + 0.2 isolation, each rounded to one decimal first."""
    return _pu_scores(*_pu_forest(spark, root, "company", "job_title", "industry", "outcome_class"))


def _pu_scores(sim: DataFrame, names: list[str], model: PipelineModel) -> DataFrame:
    pu = PR.minmax_rescale(stored(L.positive_probability(model, sim.drop("z"), "pu_raw")), "pu_raw", "_pu")
    # The isolation forest reads the same persisted rows, so the lead pipeline runs once
    # and no join back on the key is needed.
    both = U.isolation_score(pu, names)
    out = both.select(
        *KEY, "company", "job_title", "industry", "outcome_class", "similarity_score",
        round_half_even("_pu", 1).alias("pu_score"), round_half_even("isolation_score", 1).alias("isolation_score"))
    score = round_half_even(0.4 * F.col("similarity_score") + 0.4 * F.col("pu_score") +
                            0.2 * F.col("isolation_score"), 1)
    return out.withColumn("icp_v3_score", score).withColumn("icp_v3_tier", R.icp_tier("icp_v3_score"))


def run_pu_scores(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the ensemble's scores, best leads first, the importance of its features, the scores of paying and churned
    leads in short, and the churned accounts in the order in which to win them back."""
    sim, names, model = _pu_forest(spark, root, *feature_table(spark, root).columns)
    scores = write_ranked_scores(_pu_scores(sim, names, model), f"{out_dir}/scores", "icp_v3_score")
    run = spark.read.parquet(scores).withColumnsRenamed({"icp_v3_score": "icp_score", "icp_v3_tier": "icp_tier"}).withColumn("run_id", F.lit(0).cast("long"))
    accounts = CH.attach_company_scores(CH.churn_accounts(sim), run)
    out = {"scores": scores, "importance": write_stage_table(_importance(spark, names, model), f"{out_dir}/importance"),
           "summary": write_stage_table(M.score_summary(run).drop("run_id"), f"{out_dir}/score_summary"),
           "reengagement": write_stage_table(CH.reengagement_priority(accounts), f"{out_dir}/reengagement")}
    sim.unpersist()
    return out


def public_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Score distribution of confirmed customers and of all other leads, as shares fit to publish."""
    sim, names, model = _pu_forest(spark, root)
    pu = PR.minmax_rescale(stored(L.positive_probability(model, sim.drop("z"), "pu_raw")), "pu_raw", "pu_score")
    score = 0.4 * F.col("similarity") + 0.4 * F.col("pu_score") + 0.2 * F.col("isolation_score")
    group = F.when(F.col("confirmed_label") == 1, "ICP Confirmed").otherwise("Unlabeled / In-Progress")
    rows = U.isolation_score(pu, names).select(group.alias("group"), round_half_even(score, 1).alias("score"))
    return M.score_shares(materialize(rows), ["group"], "score")


def run_public_scores(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the publishable score distribution."""
    return write_stage_table(public_score_report(spark, root), f"{out_dir}/public_scores")


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    feats, names = _v3(spark, root)
    z, _ = PR.z_array(feats, names)
    z = _persist(z.select(*KEY, "z"))
    mu, axes, explained = U.pca_axes(z)
    total = 1.0  # MLlib reports each axis's share of the total variance.
    return U.project(z, mu, axes).select(*KEY, "pc1", "pc2", F.lit(explained[0] / total).alias("explained_1"),
                                         F.lit(explained[1] / total).alias("explained_2"))


SEGMENT_TRAITS = ["seniority_score", "company_size", "ind_tech", "ind_finance", "ind_consulting", "ind_education",
                  "ind_government", "reg_north_america", "reg_europe", "plat_slack", "plat_teams", "sz_micro",
                  "sz_small", "sz_mid", "sz_large", "sz_enterprise", "sen_director", "sen_c_suite", "sen_manager",
                  "sen_ic"]


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """k-means of paying leads for k = 2 and 3, scaled with all-lead statistics."""
    feats = feature_table(spark, root)
    names = FT.feature_names(feats, "v1")
    feats = stored(feats.select(*KEY, "converted", *names))
    medians = PR.exact_medians(feats, names)
    _, stats = PR.z_array(feats, names, medians=medians)
    paying = feats.filter(F.col("converted") == 1)
    z, _ = PR.z_array(paying, names, stats=stats, medians=medians)
    imputed = PR.impute_exprs([t for t in SEGMENT_TRAITS if t in names], medians)
    rows = _persist(z.select(*KEY, "z", *[v.alias(f"t_{c}") for c, v in imputed.items()]))
    parts = []
    for k in (2, 3):
        seg = U.assign_segments(rows, U.kmeans_best(rows, k))
        agg = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.avg(f"t_{c}").alias(f"m_{c}") for c in imputed])
        traits = F.slice(F.filter(F.array(*[F.when(F.col(f"m_{c}") > 0.3, F.lit(c)) for c in imputed]),
                                  lambda x: x.isNotNull()), 1, 6)
        total = seg.agg(F.count(F.lit(1)).alias("_total"))
        parts.append(agg.crossJoin(total).select(F.lit(k).alias("k"), F.col("segment").cast("int"),
                                                 F.col("n").cast("bigint"), (F.col("n") / F.col("_total")).alias("share"),
                                                 traits.alias("top_features")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- prospects
def prospect_features(prospects: DataFrame) -> DataFrame:
    """Prospects featurized with the training rules of the lead feature table."""
    size = F.when(F.col("company_size").isNull() | (F.col("company_size") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("company_size").cast("double"))
    base = prospects.select(
        "prospect_id", "job_title", "industry", "platform", "region", "is_competitor_customer",
        F.col("company_size").alias("raw_size"), size.alias("company_size"),
        R.platform_class("platform").alias("platform_clean"), R.industry_group("industry").alias("industry_group"),
        R.region_class("region").alias("region_clean"), R.seniority_label("job_title", "base").alias("seniority_label"))
    base = base.select("*", R.size_bucket("company_size").alias("size_bucket"),
                       R.seniority_score(F.col("seniority_label")).alias("seniority_score"),
                       F.coalesce((F.col("company_size") >= 500).cast("int"), F.lit(0)).alias("is_enterprise"),
                       F.lit(0).alias("has_nda"),
                       F.coalesce(F.col("is_competitor_customer").cast("int"), F.lit(0)).alias("competitor_customer"))
    return base.select("*", *[ind for p in ("plat", "ind", "reg", "sen", "sz")
                              for ind in FT.one_hot(p, F.col(R.PREFIX_SOURCE[p]))])


def reason_codes_of(prospects: DataFrame) -> DataFrame:
    """Ordered rule-based reason codes per prospect (no model involved)."""
    sen = R.seniority_label("job_title", "v1")
    trimmed = prospects.withColumn("_ind", strip_ws("industry"))
    grp = R.industry_group("_ind", R.INDUSTRY_GROUPS_PROSPECT, mode="literal")
    base = trimmed.select("prospect_id", "company_size", "platform", "region", "is_competitor_customer",
                          sen.alias("_sen"), grp.alias("_grp"))
    ind = (F.when(F.col("_grp").isin("finance", "tech"), "ind_top")
           .when(F.col("_grp").isin("consulting", "education", "government"), "ind_moderate")
           .when(F.col("_grp") == "other", "ind_low").otherwise("ind_some"))
    s = F.col("company_size")
    size = F.when(s.isNotNull() & (s != 0),
                  F.when((s >= 200) & (s <= 1000), "size_sweet_spot").when(s < 50, "size_small")
                  .when(s > 5000, "size_long_cycle").otherwise("size_ok"))

    def given(c: str):
        return F.when(F.coalesce(F.length(strip_ws(c)) > 0, F.lit(False)), F.lit(f"{c}_given"))

    comp = F.when(F.coalesce(F.col("is_competitor_customer"), F.lit(False)), F.lit("competitor_customer"))
    reasons = F.filter(F.array(F.concat(F.lit("sen_"), F.col("_sen")), ind, size, given("platform"),
                               given("region"), comp), lambda x: x.isNotNull())
    return base.select("prospect_id", reasons.alias("reasons"))


def reason_codes(spark: SparkSession, root: str) -> DataFrame:
    return reason_codes_of(read_table(spark, root, "prospects"))


def train_prospect_model(spark: SparkSession, root: str, path: str) -> str:
    """Save the best firmographic model under `path`."""
    data, names, _ = _lead_data(spark, root, "v1")
    models, metrics = _fit_all(data, names, "v1")
    data.unpersist()
    models[_pick_best(metrics, "v1", PICKED_BY["v1"])].write().overwrite().save(path)
    return path


def score_prospects(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Prospects scored by a saved firmographic model, with tiers and reason codes.

    Without a `model_path`, a model is trained on the leads first and saved in the shared folder.
    """
    path = model_path or train_prospect_model(spark, root, f"{shared_folder(spark)}/prospect-model-{uuid.uuid4().hex}")
    prospects = read_table(spark, root, "prospects")
    scored = _icp(L.positive_probability(PipelineModel.load(path), prospect_features(prospects)), "icp_score", "icp_tier")
    return scored.select("prospect_id", "icp_score", "icp_tier").join(reason_codes_of(prospects), "prospect_id")


def run_prospect_scores(spark: SparkSession, root: str, model_path: str, out_dir: str) -> str:
    """Write the prospects' scores by a saved model, best first."""
    return write_ranked_scores(score_prospects(spark, root, model_path), f"{out_dir}/prospect_scores", "icp_score", ("prospect_id",))
