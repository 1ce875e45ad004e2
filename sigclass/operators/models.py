"""Classifier pipelines: min-max scaling followed by logistic regression, a
random forest or a multilayer perceptron, all stock MLlib stages.

A pipeline reads a ``features`` vector made from the ``signal`` array at the
boundary (``array_to_vector``), so the same saved model scores batch tables and
message streams alike, and a plain Spark application can load it.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import MinMaxScaler, MinMaxScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass.config import FOREST_PARAMS, LABEL, LOGISTIC_PARAMS, MLP_PARAMS, THRESHOLD, WIDTH
from sigclass.operators.metrics import predict

FEATURES = "features"
SCALED = "scaled"
MODEL_KINDS = ("logistic", "forest", "mlp")
# Classifiers whose training costs much per row; logistic regression, cheap
# per row, runs faster on fewer, larger partitions.
COMPUTE_HEAVY = ("forest", "mlp")
# Raise it for training tables of many gigabytes.
TRAINING_PARTITIONS = 64


def with_features(df: DataFrame, signal: str = "signal") -> DataFrame:
    """Add the ``features`` vector built from the signal array."""
    return df.withColumn(FEATURES, array_to_vector(F.col(signal)))


def scaler() -> MinMaxScaler:
    """Per-position (x - min) / (max - min) with the bounds of the fitting rows;
    a position constant in training maps to 0.5; nothing is clipped."""
    return MinMaxScaler(inputCol=FEATURES, outputCol=SCALED)


def classifier(kind: str, **overrides):
    """An unfitted classifier of the given kind with the workload's settings."""
    common = {"featuresCol": SCALED, "labelCol": LABEL}
    if kind == "logistic":
        return LogisticRegression(**{**common, **LOGISTIC_PARAMS, "threshold": THRESHOLD, **overrides})
    if kind == "forest":
        return RandomForestClassifier(**{**common, **FOREST_PARAMS, **overrides})
    if kind == "mlp":
        params = {**common, **MLP_PARAMS, **overrides}
        params.setdefault("initialWeights", glorot_weights(params["layers"], params["seed"]))
        return MultilayerPerceptronClassifier(**params)
    raise ValueError(f"unknown model kind {kind!r}; expected one of {MODEL_KINDS}")


def glorot_weights(layers: list[int], seed: int) -> Vectors:
    """Initial weights of a perceptron with the given layer sizes, drawn with
    ``seed``: each layer's weights uniform in +-sqrt(6 / (fan_in + fan_out)),
    biases 0 (Glorot initialisation). It keeps the sigmoid units away from
    saturation at the start, so L-BFGS can leave the class-prior plateau.
    """
    rng = np.random.default_rng(seed)
    parts = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        parts.append(rng.uniform(-limit, limit, size=fan_in * fan_out))
        parts.append(np.zeros(fan_out))
    return Vectors.dense(np.concatenate(parts))


def build_pipeline(kind: str, **overrides) -> Pipeline:
    """Scaler and classifier as one estimator, fitted and saved together."""
    return Pipeline(stages=[scaler(), classifier(kind, **overrides)])


def fit(kind: str, train: DataFrame, signal: str = "signal", **overrides) -> PipelineModel:
    """Fit scaler and classifier on the training rows (label 0/1, usable signal).

    The narrow training rows are persisted for the many passes the solvers
    make, then released.
    """
    rows = with_features(train, signal).select(FEATURES, F.col(LABEL).cast("double").alias(LABEL))
    _require_rows(rows)
    if kind in COMPUTE_HEAVY:
        rows = spread(rows)
    rows = rows.persist()
    try:
        return build_pipeline(kind, **overrides).fit(rows)
    finally:
        rows.unpersist()


def spread(rows: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Rows dealt by their content into a fixed number of partitions.

    Tree and network training cost much per row, so rows read from a few files
    would leave most cores idle. Seeded training also depends on how rows are
    dealt, so it must not follow from the files or the cluster: the same rows
    give the same model for the same ``partitions``."""
    return rows.repartition(partitions, F.xxhash64(vector_to_array(F.col(FEATURES)), F.col(LABEL)))


def score(model: PipelineModel, df: DataFrame, signal: str = "signal", keep: list[str] | None = None) -> DataFrame:
    """Score rows with a fitted pipeline: add ``score`` (class-1 probability)
    and ``prediction`` (1.0 when the score is above 0.5). The label, if any, is
    never shown to the model. Only ``keep`` columns (default: all input
    columns but the signal) are carried through."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != signal]
    hidden = [c for c in keep if c == LABEL]
    inputs = df.select(*keep, F.col(signal))
    if hidden:
        inputs = inputs.withColumnRenamed(LABEL, "_label_in")
    out = model.transform(with_features(inputs, signal))
    out = out.withColumn("score", vector_to_array(F.col("probability")).getItem(1))
    names = ["_label_in" if c == LABEL else c for c in keep]
    out = out.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], F.col("score"))
    return out.withColumn("prediction", predict(F.col("score")))


def save(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Persist the fitted pipeline as one folder; by default replace what is there."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Restore a saved pipeline, through ``spark`` when given."""
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether something is saved at ``path``; whether it can be loaded is for ``load`` to say."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def fit_scaler(train: DataFrame, signal: str = "signal") -> MinMaxScalerModel:
    """Fit only the min-max scaler on the training rows."""
    rows = with_features(train, signal).select(FEATURES)
    _require_rows(rows)
    return scaler().fit(rows)


def _require_rows(rows: DataFrame) -> None:
    """Refuse to fit on an empty training set, with a clear message."""
    if rows.isEmpty():
        raise ValueError("no training rows: every beat was rejected or fell in the test split")


def scaler_bounds(spark: SparkSession, model: MinMaxScalerModel) -> DataFrame:
    """The fitted bounds as rows: position (1-based), lo, hi."""
    lo = model.originalMin.toArray().tolist()
    hi = model.originalMax.toArray().tolist()
    rows = [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(lo, hi))]
    return spark.createDataFrame(rows, "position int, lo double, hi double")


def scale(model: MinMaxScalerModel, df: DataFrame, signal: str = "signal", out: str = "scaled") -> DataFrame:
    """Rescale the signal array with stored bounds, as an array column ``out``."""
    scaled = model.transform(with_features(df, signal))
    arr = vector_to_array(F.col(SCALED))
    return scaled.withColumn("_scaled_array", arr).drop(SCALED, FEATURES, signal).withColumnRenamed("_scaled_array", out)


def fixed_weights(width: int = WIDTH) -> tuple[list[float], float]:
    """Weights of the fixed, checkable scoring model: +0.75 on scaled positions
    10..29, -0.75 on 35..49, 0 elsewhere, intercept -1. It mirrors the
    model-free score (early window minus late window) as a probability."""
    weights = [0.0] * width
    for pos in range(10, 30):
        weights[pos - 1] = 0.75
    for pos in range(35, 50):
        weights[pos - 1] = -0.75
    return weights, -1.0


def fit_fixed(train: DataFrame, signal: str = "signal", weights: list[float] | None = None, intercept: float | None = None) -> PipelineModel:
    """A pipeline with scaler bounds learned from ``train`` and logistic weights
    pinned to known values, so every score it gives can be recomputed by hand.

    The weights are pinned through the public API: lower and upper bounds on
    coefficients and intercept are set equal, so the solver has nothing to
    move. The logistic stage is fitted on two scaled rows, all zeros and all
    ones: in them every position has a spread, without which MLlib would drop
    its weight, also where a position is constant in ``train``.
    """
    if weights is None:
        weights, default_intercept = fixed_weights()
        intercept = default_intercept if intercept is None else intercept
    n = len(weights)
    bound = Matrices.dense(1, n, weights)
    icpt = Vectors.dense([intercept])
    lr = LogisticRegression(
        featuresCol=SCALED,
        labelCol=LABEL,
        maxIter=1,
        regParam=0.0,
        standardization=False,
        lowerBoundsOnCoefficients=bound,
        upperBoundsOnCoefficients=bound,
        lowerBoundsOnIntercepts=icpt,
        upperBoundsOnIntercepts=icpt,
        threshold=THRESHOLD,
    )
    ends = [(Vectors.dense([x] * n), x) for x in (0.0, 1.0)]
    pinned = lr.fit(train.sparkSession.createDataFrame(ends, [SCALED, LABEL]))
    return PipelineModel(stages=[fit_scaler(train, signal), pinned])
