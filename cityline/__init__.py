"""cityline: service-request staging, validation, normalization and analytics on Spark.

Jobs are functions of ``(spark, tables)`` returning a DataFrame, where ``tables``
is a folder of Parquet tables or a :class:`cityline.sources.catalog.Tables`.
"""

__version__ = "0.1.0"
