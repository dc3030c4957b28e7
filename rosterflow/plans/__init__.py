"""End-to-end jobs that run against a data directory.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that write
take ``output``, a new directory for their tables and checkpoints, which defaults to a fresh directory
under ``spark.checkpoint.dir``. Each job is defined next to the DataFrame function that implements it.
"""
