"""End-to-end jobs: each reads the tables from a folder and returns one DataFrame.

Every job takes ``(spark, tables_dir)``.  Jobs that write outputs put them in a new
folder below the shared folder named by ``spark.checkpoint.dir``.
"""
