"""curata: curate landed CSV certificate batches into clean, queryable Parquet tables with Spark.

The library is a set of DataFrame functions.  Sources list and read the landing area, operators
clean, cast, filter, de-duplicate and route records, sinks write size-targeted Parquet and keep a
catalog in line with it, plans compose these steps into the curation job, and streaming runs the
same work continuously.  ``curata.jobs`` holds one ready-made job per report or step, each taking
a SparkSession and the folder that holds the input tables.
"""

__version__ = "0.1.0"
