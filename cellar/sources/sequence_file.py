"""Hadoop SequenceFiles of (Text key, Text value) pairs.

SequenceFiles are the input format of the batch jobs.  They are read and
written at the file boundary through the RDD API (PySpark has no
DataFrame reader for them) and become a two-column DataFrame at once.
For repeated queries convert them to Parquet once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"
SEQUENCE_SCHEMA = "key string, value string"


def write_sequence_file(df: DataFrame, path: str, key: str = "key",
                        value: str = "value") -> None:
    """Write two string columns as a SequenceFile of Text pairs."""
    pairs = df.select(key, value).rdd.map(lambda row: (row[0], row[1]))
    pairs.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile of Text pairs as ``key string, value string``."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, SEQUENCE_SCHEMA)
