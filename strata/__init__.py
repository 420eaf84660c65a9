"""Layered ETL and data-quality operators for Apache Spark.

Raw extracts land in a bronze layer with row lineage, are deduplicated, imputed,
typed and enriched into silver, and are aggregated into gold business metrics.
Every operator is a plain function from DataFrame to DataFrame built on Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
