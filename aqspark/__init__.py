"""aqspark: air-quality sensor analytics on Apache Spark.

Raw sensor deliveries are cleaned and deduplicated into a staging table,
shaped into a small star schema (stations, pollutants, readings) and
summarised into daily, trend and ranking marts.  Ingest runs as batch jobs
or Structured Streaming queries.  Every operator takes and returns Spark
DataFrames (or Columns), so Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
