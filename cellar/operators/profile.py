"""Profiles, sketches and samples over typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.005
# Accuracy of the approximate percentile sketch (rank error about 1/accuracy).
PERCENTILE_ACCURACY = 10_000


def measure_stats(df: DataFrame, by: str, measures: list[str]) -> DataFrame:
    """Per group and measure: n, min, max, mean and sample standard
    deviation (null when n is 1).

    All measures are aggregated in one wide pass (one shuffle of
    ``groups x tasks`` partial rows) and only the small result is
    unpivoted; unpivoting the input first would shuffle 13 times the rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for m in measures:
        aggs += [F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max"),
                 F.avg(m).alias(f"{m}__mean"), F.stddev_samp(m).alias(f"{m}__sd")]
    wide = df.groupBy(by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"),
                              F.col(f"{m}__min").alias("min"), F.col(f"{m}__max").alias("max"),
                              F.col(f"{m}__mean").alias("mean"),
                              F.col(f"{m}__sd").alias("stddev")) for m in measures])
    return (wide.select(by, F.col("_n").alias("n"), F.inline(rows))
                .withColumn("stddev", F.when(F.col("n") > 1, F.col("stddev")))
                .select(by, "measure", "n", "min", "max", "mean", "stddev"))


def approx_percentiles(df: DataFrame, column: str, probabilities: list[float],
                       by: str | None = None) -> DataFrame:
    """Values of ``column`` near the given rank fractions, from a mergeable
    quantile sketch (partial per task, merged after the shuffle)."""
    pct = F.percentile_approx(column, probabilities, PERCENTILE_ACCURACY).alias("_p")
    grouped = df.groupBy(by) if by else df.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("n"), pct)


def approx_distinct(column: str, rsd: float = DISTINCT_RSD):
    """HyperLogLog++ estimate of distinct values, as double."""
    return F.approx_count_distinct(column, rsd).cast("double")


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counting is a partial aggregate (one row per key per task), so the
    counts are exact at no extra shuffle cost; the total is their sum,
    added up from partial sums as well.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= total * share).select(key, F.col("rows").cast("double").alias("rows"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed, the source file name and the row's
    index in that file, so the sample is the same whatever the cluster
    layout or partition count, and repeated rows are drawn separately.
    """
    meta = df.select("*", F.col("_metadata.file_name").alias("_f"),
                     F.col("_metadata.row_index").alias("_i"))
    draw = F.xxhash64(F.lit(seed), F.col("_f"), F.col("_i"))
    unit = draw.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return meta.where(unit < F.lit(fraction)).drop("_f", "_i")


def row_copies(df: DataFrame, columns: list[str], alias: str = "copies") -> DataFrame:
    """Distinct rows over ``columns`` with the number of copies of each.

    Null equals null in grouping.  Repeats collapse map-side, so a row
    repeated a third of the table costs one row per task on the wire.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(alias))
