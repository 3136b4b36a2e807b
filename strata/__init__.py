"""Incremental enrolment loads and star-schema reporting on Apache Spark.

Daily export files are landed as text, typed and upserted into a bronze
table, cleaned into silver, split into a gold star schema and answered as
report visuals. Every stage is a DataFrame function; the composite jobs in
``strata.plans`` chain them and write each result as a new Parquet table.
"""

__all__ = ["schemas"]
