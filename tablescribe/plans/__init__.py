"""Predefined jobs that run on an archive directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only selects the input tables and settings for operators and streaming jobs. It never writes to the
archive: logs, stores and checkpoints go to a new directory under ``spark.checkpoint.dir``.
"""
