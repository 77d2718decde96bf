"""sublake: a Spark-native lake for subscription events.

Hourly raw JSON is refined into bronze, silver and gold tables; every
subscription gets a list price and a service tier from a fixed plan
catalog; subscribers are summarised by plan and by state. Both snapshot
(overwrite) and append pipelines are provided, plus run history,
retention, topic landing and publishing, data-quality reports and
subscription-state analytics. Everything is written with the DataFrame,
SQL and Structured Streaming APIs over plain Parquet and JSON files.
"""

__version__ = "0.1.0"
