"""Written intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellar.session import scratch_path


def stage(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it
    back.  Later steps then start from files that every executor can reach,
    and Spark knows the table's true size when it plans joins.  ``options`` are
    those of the Parquet writer."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
