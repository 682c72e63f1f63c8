"""clickpulse: online-shop clickstream and change-data analytics on Apache Spark.

The library turns a web shop's access log and the change streams of its
database into clean events, current tables, traffic/sales/funnel reports,
per-session behaviour facts (batch, incremental and streaming), model
features, and MLlib models with their evaluation.

Layout:
  functions/  column expressions shared by batch and streaming jobs
  sources/    declared schemas, table readers, lake writers and catalog work
  operators/  DataFrame -> DataFrame building blocks
  plans/      complete jobs of (spark, data_dir) that read the shop tables
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
