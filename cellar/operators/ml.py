"""Clustering and classification of records.

Lloyd's k-means runs as one Spark aggregation per round; only the k
centres (k x dimensions numbers) travel through the driver.  The
classifiers are Spark ML pipelines trained and scored on executors.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column by (x - mean) / population standard deviation
    (0 for a constant column).  The statistics are one aggregate row."""
    stats = df.agg(*[F.avg(c).alias(f"{c}__m") for c in columns],
                   *[F.stddev_pop(c).alias(f"{c}__s") for c in columns]).first()
    exprs = []
    for c in columns:
        mean, sd = stats[f"{c}__m"], stats[f"{c}__s"]
        if sd:
            exprs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            exprs.append(F.lit(0.0).alias(c))
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *exprs)


def _partial_sums(columns: list[str], centres, previous):
    """Per-partition k-means statistics: for each cluster under ``centres``,
    its point count, the points that were in another cluster under
    ``previous``, and the coordinate sums.  Vectorized with numpy over
    Arrow batches; only k rows per partition leave the task."""
    current_c = np.asarray(centres, dtype=float)
    previous_c = np.asarray(previous, dtype=float)
    k, dim = current_c.shape

    def nearest(x, c):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        return d.argmin(axis=1)  # first minimum: ties go to the smaller index

    def run(batches):
        n = np.zeros(k, dtype=np.int64)
        changed = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, dim))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            a = nearest(x, current_c)
            b = nearest(x, previous_c)
            n += np.bincount(a, minlength=k)
            changed += np.bincount(a, weights=(a != b), minlength=k).astype(np.int64)
            for j in range(dim):
                sums[:, j] += np.bincount(a, weights=x[:, j], minlength=k)
        out = {"_a": np.arange(1, k + 1, dtype=np.int32), "_n": n, "_chg": changed}
        for j, c in enumerate(columns):
            out[c] = sums[:, j]
        yield pd.DataFrame(out)

    return run


def kmeans(points: DataFrame, columns: list[str], initial: list[list[float]],
           max_rounds: int = 100) -> tuple[list[list[float]], list[int], int]:
    """Lloyd's algorithm from given centres.

    Each round is one pass over the cached points: every task assigns its
    points to the nearest current centre and emits k rows of partial
    counts and coordinate sums (plus the points whose assignment changed
    since the previous round).  Only their k sums and the k centres travel through the driver, whatever the number of points.  It stops when no assignment
    changes (or after ``max_rounds``); an empty cluster keeps its centre.
    Returns (centres, cluster sizes, rounds).
    """
    k = len(initial)
    pts = points.select(*columns).persist()
    schema = ", ".join(["_a int", "_n long", "_chg long"] + [f"{c} double" for c in columns])
    centres = [list(map(float, c)) for c in initial]
    previous = centres
    rounds = 0
    sizes = [0] * k
    try:
        while rounds < max_rounds:
            rounds += 1
            # Summed by cluster in Spark, so k rows reach the driver.
            partials = (pts.mapInPandas(_partial_sums(columns, centres, previous), schema)
                           .groupBy("_a").agg(*[F.sum(c).alias(c) for c in ["_n", "_chg", *columns]])
                           .collect())
            counts = np.zeros(k, dtype=np.int64)
            sums = np.zeros((k, len(columns)))
            changes = 0
            for r in partials:
                counts[r["_a"] - 1] += r["_n"]
                changes += r["_chg"]
                sums[r["_a"] - 1] += [r[c] for c in columns]
            sizes = [int(n) for n in counts]
            new_centres = [list(c) for c in centres]
            for i in range(k):
                if counts[i]:
                    new_centres[i] = [float(v) for v in sums[i] / counts[i]]
            if rounds > 1 and changes == 0:
                break
            previous, centres = centres, new_centres
    finally:
        pts.unpersist()
    return centres, sizes, rounds


def train_forest(train: DataFrame, features: list[str], label: str,
                 model_path: str | None = None, seed: int = 7) -> PipelineModel:
    """Random forest on numeric features; predictions come back as label text."""
    indexer = StringIndexer(inputCol=label, outputCol="_label")
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features",
                                    numTrees=60, maxDepth=10, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted",
                            labels=model.stages[0].labels)
    full = PipelineModel(stages=model.stages + [to_text])
    if model_path:
        full.write().save(model_path)
    return full


def train_logistic(train: DataFrame, features: list[str], label: str, positive: str,
                   model_path: str | None = None) -> PipelineModel:
    """Regularised logistic regression for a binary label on numeric
    features (standardized inside the pipeline)."""
    assembler = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True)
    lr = LogisticRegression(labelCol="_label", featuresCol="_features", regParam=0.01,
                            maxIter=200)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(
        train.withColumn("_label", (F.col(label) == positive).cast("double")))
    if model_path:
        model.write().save(model_path)
    return model


def impute_with_indicators(df: DataFrame, reference: DataFrame,
                           numeric: list[str]) -> tuple[DataFrame, list[str]]:
    """Fill null numbers with their mean over ``reference`` (the training
    rows) and add a 0/1 null indicator per column; returns the frame and
    the feature names.  The means are one row of numbers, used as literals."""
    means = reference.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first()
    out = df
    names = []
    for c in numeric:
        fill = float(means[c]) if means[c] is not None else 0.0
        out = (out.withColumn(f"{c}__v", F.coalesce(F.col(c).cast("double"), F.lit(fill)))
                  .withColumn(f"{c}__null", F.col(c).isNull().cast("double")))
        names += [f"{c}__v", f"{c}__null"]
    return out, names


def positive_probability() -> Column:
    """Probability of class 1 from a binary classifier's output vector."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col("probability"))[1]


def accuracy(scored: DataFrame, truth: str, predicted: str) -> float:
    row = scored.agg(F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("a")).first()
    value = float(row["a"]) if row and row["a"] is not None else float("nan")
    log.info("held-out accuracy %.4f", value)
    return value
