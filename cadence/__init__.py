"""cadence: retail, weather, text and clustering analytics as Spark DataFrame jobs.

Layout:

* ``sources``   -- readers and writers for the CSV, text and Parquet inputs.
* ``functions`` -- column expressions (revenue, order days, tokens, prime factors).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- named jobs over a folder of tables, ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the retail reports.
"""

__version__ = "0.1.0"
