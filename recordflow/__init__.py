"""recordflow: Spark jobs for an operational records back office.

The library covers incremental extracts of insurance tables, claims analysis
(batch and streaming), data-quality checks, key constraints over app tables,
extraction from landed web pages and payload files, text and log
transformation, and health reporting over a fleet of hosts.

Every operator is a function from DataFrames to a DataFrame.  The functions in
``recordflow.plans`` and ``recordflow.streaming`` wire operators to tables
stored as Parquet under one folder and take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
