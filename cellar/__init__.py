"""cellar: relational jobs and keyed tables on Spark DataFrames.

The package turns raw comma-separated record lines into typed tables, runs
projection, selection, grouped aggregates, products and joins over them,
and stores records as keyed tables of versioned cells (row key, column
family, qualifier, value, version) on Parquet, with range, prefix and
family scans, latest-value upserts and streaming ingestion.

Every operator is a function from DataFrames to DataFrames built from
Spark SQL column expressions, so Catalyst plans and runs the work.
"""

__version__ = "0.1.0"
