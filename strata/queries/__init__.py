"""Jobs answering one load or report question each.

Every job is a function of ``(spark, folder)`` that reads the tables it
needs as ``<folder>/<table>.parquet`` and returns a DataFrame. Where the
result can be stated in SQL, a DuckDB statement of it sits beside the job
as a module constant and the tests compare the two.
"""
