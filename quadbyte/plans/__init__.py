"""End-to-end jobs over a directory of input tables, each a function of ``(spark, tables)``.

Jobs that write data also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in SQL, a constant next to the job
holds a DuckDB reference query, written for clarity rather than scale. The tests compare the two.
"""
