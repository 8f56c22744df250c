"""tillhub: Spark jobs for a metadata-driven retail data platform.

The library loads landed CSV files and seed tables, keeps a column-metadata
table in step with a source database's catalog, checks key columns for nulls
and duplicates, attaches each customer's transaction count to their sales rows,
and stores the results as versioned tables, snapshots and Parquet hub datasets.

Every operator is a plain function from DataFrames to DataFrames built on the
DataFrame API, so Catalyst plans, prunes and pushes down the whole job; I/O
sits at the edges in :mod:`tillhub.sources`.
"""

__version__ = "0.1.0"
