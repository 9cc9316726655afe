"""Supervised learners as saveable Spark ML pipelines with the library's presets.

A fitted scorer is one `PipelineModel`: a SQL stage that imputes with training medians
(and z-scores with training statistics for the linear and Bayes models), a vector
assembler, and the MLlib classifier. Statistics are fitted on training rows only and
travel with the saved model, so scoring new rows never refits them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import checkpoint_dir, stored
from leadlens.models.boosting import Boosted, boost_together
from leadlens.models.oversample import smote
from leadlens.models.prep import KEY, balanced_weights, boost_weight, class_counts, exact_medians, mean_std

SEED = 42
# Training rows per partition of an iterative fit. Each boosting round and tree level is a
# Spark job over every partition, so partitions are sized to the data: tiny sets train
# in one task, large ones spread over ceil(rows / this) tasks.
ROWS_PER_PARTITION = 100_000
# Rows up to which trees are fitted on each row by itself. In larger sets equal rows are joined, once numeric features have
# been cut into levels. Learners that draw rows then draw packs of equal ones, at least about as many packs as this.
ROWS_APART = 500_000
# Levels of a feature: as many values as trees tell apart.
LEVELS = 32
# Deep trees remember the node each row has reached instead of walking down from the root; all split as many
# nodes in one pass as fit into this memory.
TREES = {"checkpointInterval": 10, "maxMemoryInMB": 1024}
# Above this depth a forest remembers nodes. That takes a number for each row and tree, which shallow trees need not.
DEEP = 10


@dataclass(frozen=True)
class Learner:
    """One model configuration: algorithm, hyperparameters, weighting and scaling."""

    name: str
    algo: str  # logistic, forest, gbt, bayes
    params: dict = field(default_factory=dict)
    weights: str | None = None  # balanced, boost or None
    scaled: bool = False
    oversample: bool = False  # synthetic rows of label 1, where these are rare


# Hyperparameter presets (seed 42 throughout). Logistic C is the inverse regularization
# strength; MLlib's regParam equals 1 / (C x sum of weights) for the same optimum.
PRESETS: dict[str, list[Learner]] = {
    "lead": [
        Learner("logistic", "logistic", {"C": 1.0, "maxIter": 1000}, "balanced", True),
        Learner("random_forest", "forest", {"numTrees": 200, "maxDepth": 30}, "balanced"),
        Learner("gradient_boosting", "gbt", {"maxIter": 200, "stepSize": 0.05, "maxDepth": 4}),
        Learner("weighted_boosting", "gbt", {"maxIter": 300, "stepSize": 0.05, "maxDepth": 4}, "boost"),
        Learner("balanced_boosting", "gbt", {"maxIter": 300, "stepSize": 0.05, "maxDepth": 5}, "balanced"),
        Learner("naive_bayes", "bayes", {}, None, True),
    ],
    "v1": [
        Learner("logistic", "logistic", {"C": 0.1, "maxIter": 2000}, "balanced", True),
        Learner("random_forest", "forest", {"numTrees": 300, "maxDepth": 6}, "balanced"),
        Learner("weighted_boosting", "gbt", {"maxIter": 400, "stepSize": 0.03, "maxDepth": 3,
                                             "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}, "boost"),
    ],
    "v2": [
        Learner("logistic", "logistic", {"C": 0.5, "maxIter": 2000}, "balanced", True),
        Learner("random_forest", "forest", {"numTrees": 300, "maxDepth": 5}, "balanced"),
        Learner("weighted_boosting", "gbt", {"maxIter": 400, "stepSize": 0.03, "maxDepth": 3,
                                             "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}, "boost"),
    ],
    "eval": [
        Learner("logistic", "logistic", {"C": 0.5, "maxIter": 2000}, "balanced", True),
        Learner("random_forest", "forest", {"numTrees": 300, "maxDepth": 5}, "balanced"),
        Learner("weighted_boosting", "gbt", {"maxIter": 400, "stepSize": 0.03, "maxDepth": 3}, "boost"),
    ],
    "v3": [Learner("random_forest", "forest", {"numTrees": 300, "maxDepth": 6}, "balanced")],
}


# Learners that compete for a version's scores. The firmographic ones are scaled and oversampled alike.
CANDIDATES = PRESETS | {"v1": [replace(lrn, scaled=True, oversample=True) for lrn in PRESETS["v1"]]}


def learner(preset: str, name: str) -> Learner:
    for lrn in PRESETS[preset]:
        if lrn.name == name:
            return lrn
    raise KeyError(f"{preset}/{name}")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def prep_stage(features: list[str], medians: dict[str, float] | None,
               stats: dict[str, tuple[float, float]] | None) -> SQLTransformer:
    """SQL stage adding `_x_i` columns: median-imputed (or zero-filled) and optionally z-scored."""
    exprs = []
    for i, c in enumerate(features):
        fill = repr(float(medians[c])) if medians else "0.0"
        v = f"coalesce(CAST({_q(c)} AS DOUBLE), CAST({fill} AS DOUBLE))"
        if stats:
            m, s = stats[c]
            v = f"(({v}) - CAST({m!r} AS DOUBLE)) / CAST({s!r} AS DOUBLE)"
        exprs.append(f"{v} AS _x_{i}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def _estimator(lrn: Learner, n_weight: float, weighted: bool = False):
    p = dict(lrn.params)
    common = {"featuresCol": "_features", "labelCol": "_label"}
    if lrn.weights or weighted:
        common["weightCol"] = "_weight"
    if lrn.algo == "logistic":
        return LogisticRegression(regParam=1.0 / (p["C"] * max(n_weight, 1.0)), elasticNetParam=0.0,
                                  maxIter=p["maxIter"], standardization=False, tol=1e-8, **common)
    if lrn.algo == "forest":
        return RandomForestClassifier(numTrees=p["numTrees"], maxDepth=p["maxDepth"],
                                      featureSubsetStrategy="sqrt", seed=SEED, cacheNodeIds=p["maxDepth"] > DEEP, **TREES, **common)
    if lrn.algo == "gbt":
        return GBTClassifier(maxIter=p["maxIter"], stepSize=p["stepSize"], maxDepth=p["maxDepth"],
                             subsamplingRate=p.get("subsamplingRate", 1.0),
                             featureSubsetStrategy=p.get("featureSubsetStrategy", "all"), seed=SEED, **TREES, **common)
    if lrn.algo == "bayes":
        return NaiveBayes(modelType="gaussian", **common)
    raise ValueError(lrn.algo)


class TrainingRows(NamedTuple):
    """Rows ready to fit on, the stage that prepares others alike, and the rows per class."""

    stage: SQLTransformer
    rows: DataFrame
    counts: dict[int, int]

    def placed(self) -> DataFrame:
        """The rows, placed and ordered by what they hold.

        Learners that sample do so by partition and place: the fit then does not depend on how the rows came in.
        """
        return _placed(self.rows, [c for c in self.rows.columns if c != "label"], sum(self.counts.values()))


def _placed(rows: DataFrame, order: list[str], count: int, each: int = ROWS_PER_PARTITION) -> DataFrame:
    return rows.repartition(max(1, math.ceil(count / each)), *order).sortWithinPartitions(*order)


def _level(value: str, edges: list[float]) -> str:
    """SQL for the first of the rising `edges` that is not below `value`; the last one for greater values."""
    if len(edges) == 1:
        return f"{edges[0]!r}D"
    half = len(edges) // 2
    return f"IF({value} <= {edges[half - 1]!r}D, {_level(value, edges[:half])}, {_level(value, edges[half:])})"


def feature_levels(rows: DataFrame, width: int) -> dict[int, list[float]]:
    """Upper edges of the levels of every feature with more values than trees tell apart: its quantiles."""
    if not width:
        return {}
    counts = rows.agg(*[F.approx_count_distinct(F.col("features")[i]) for i in range(width)]).first()
    many = [i for i in range(width) if counts[i] > LEVELS]
    shares = F.array(*[F.lit(k / LEVELS) for k in range(1, LEVELS + 1)])
    found = rows.agg(*[F.percentile(F.col("features")[i], shares) for i in many]).first() if many else ()
    return {i: sorted({float(e) for e in edges}) for i, edges in zip(many, found)}


def join_equal(ready: TrainingRows, width: int, drawn: bool) -> tuple[SQLTransformer, DataFrame]:
    """Join equal rows for a fit of trees: (stage that prepares others alike, rows with the number `n` that each stands for).

    Trees cut numeric features into levels anyway. Here this is done first, so that a set of categories and a few numbers
    has a bounded number of different rows. With `drawn`, frequent rows stay in several packs for the learner to draw from.
    """
    levels = feature_levels(ready.rows, width)
    stage = ready.stage
    if levels:
        new = ", ".join(f"{_level(f'_x_{i}', edges)} AS _x_{i}" for i, edges in levels.items())
        stage = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(f'_x_{i}' for i in levels)}), {new} FROM ({stage.getStatement()})")
    values = [F.expr(_level(f"features[{i}]", levels[i])) if i in levels else F.col("features")[i] for i in range(width)]
    joined = ready.rows.select(F.array(*values).alias("features"), "label").groupBy("features", "label").agg(F.count(F.lit(1)).alias("n"))
    together = math.ceil(sum(ready.counts.values()) / ROWS_APART)
    packs = F.ceil(F.col("n") / together) if drawn else F.lit(1)
    rows = stored(joined.withColumn("packs", packs.cast("int")).select(
        "features", "label", (F.col("n") / F.col("packs")).alias("n"), F.explode(F.sequence(F.lit(1), "packs")).alias("pack")))
    # There are few of them: smaller partitions keep all cores busy.
    return stage, _placed(rows, ["features", "label", "pack"], rows.count(), ROWS_PER_PARTITION // 4)


def prepare(train: DataFrame, features: list[str], label: str, lrn: Learner, impute: str = "median") -> TrainingRows:
    """Impute, scale and, if the learner asks for it, oversample; all of it fitted on `train` only.

    Learners of equal `scaled` and `oversample` can share the result.
    """
    medians = exact_medians(train, features) if impute == "median" else None
    stats = None
    if lrn.scaled:
        stats = mean_std(train, {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c] if medians else 0.0)) for c in features})
    stage = prep_stage(features, medians, stats)
    inputs = [f"_x_{i}" for i in range(len(features))]
    key = [c for c in KEY if c in train.columns]
    rows = stage.transform(train).select(*key, F.array(*inputs).alias("features"), F.col(label).cast("int").alias("label"))
    if lrn.oversample:
        rows = smote(rows)
    rows = rows.select(*key, "features", "label").persist(StorageLevel.MEMORY_AND_DISK)  # synthetic rows have no key
    return TrainingRows(stage, rows, class_counts(rows, "label"))


def row_weights(lrn: Learner, counts: dict[int, int]) -> tuple[float, float]:
    """Weight of a row of label 0 and of label 1."""
    if lrn.weights == "balanced":
        balanced = balanced_weights(counts)
        return balanced[0] or 0.0, balanced[1] or 0.0
    return 1.0, boost_weight(counts) if lrn.weights == "boost" else 1.0


def fit_prepared(ready: TrainingRows, lrn: Learner) -> PipelineModel:
    """Fit the classifier on prepared rows."""
    zero, one = row_weights(lrn, ready.counts)
    stage, weight = ready.stage, F.when(F.col("label") == 1, F.lit(one)).otherwise(F.lit(zero))
    joined = lrn.algo in ("forest", "gbt") and sum(ready.counts.values()) > ROWS_APART
    if joined:
        width = ready.rows.select(F.size("features")).first()[0]
        stage, rows = join_equal(ready, width, drawn=lrn.algo == "forest" or lrn.params.get("subsamplingRate", 1.0) < 1)
        weight = weight * F.col("n")
    else:
        rows = ready.placed()
    train_set = rows.select(array_to_vector("features").alias("_features"), F.col("label").cast("double").alias("_label"),
                            weight.alias("_weight")).persist(StorageLevel.MEMORY_AND_DISK)
    checkpoint_dir(train_set.sparkSession)  # boosting cuts its lineage there every few rounds
    try:
        model = _estimator(lrn, ready.counts.get(0, 0) * zero + ready.counts.get(1, 0) * one, joined).fit(train_set)
    finally:
        train_set.unpersist()
    inputs = [f"_x_{i}" for i in range(model.numFeatures)]
    return PipelineModel(stages=[stage, VectorAssembler(inputCols=inputs, outputCol="_features"), model])


def fit_scorer(train: DataFrame, features: list[str], label: str, lrn: Learner, impute: str = "median") -> PipelineModel:
    """Fit imputation, scaling, weights and the classifier on `train` only."""
    return fit_prepared(prepare(train, features, label, lrn, impute), lrn)


def boosted_folds(ready: dict[int, TrainingRows], learners: list[Learner], folded: DataFrame, width: int) -> DataFrame:
    """Fit boosted learners on the prepared training rows of all folds together: (model, group, p, y) for the rows of each `fold`."""
    models = [Boosted(lrn.name, lrn.params["maxIter"], lrn.params["stepSize"], lrn.params["maxDepth"], {k: row_weights(lrn, r.counts) for k, r in ready.items()},
                      lrn.params.get("subsamplingRate", 1.0), float(lrn.params.get("featureSubsetStrategy", 1.0))) for lrn in learners]
    inputs = F.array(*[f"_x_{i}" for i in range(width)]).alias("features")
    parts = []
    for k, fold in ready.items():
        held = fold.stage.transform(folded.filter(F.col("fold") == k)).select(*KEY, inputs, F.col("label").cast("int").alias("label"), F.lit(False).alias("train"))
        rows = fold.rows.select(*KEY, "features", "label", F.lit(True).alias("train")).unionAll(held)
        parts.append(rows.select(F.lit(k).alias("group"), "features", "label", "train", F.xxhash64(*KEY, "features").alias("seed")))
    return boost_together(reduce(DataFrame.unionAll, parts), models)


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """`df` with the model's positive-class probability; helper columns are dropped."""
    scored = model.transform(df)
    helper = [c for c in scored.columns if c.startswith("_x_")] + ["_features", "rawPrediction", "prediction",
                                                                  "probability"]
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("_p", prob).drop(*[c for c in helper if c in scored.columns]) \
        .withColumnRenamed("_p", out)


def classifier(model: PipelineModel):
    return model.stages[-1]
