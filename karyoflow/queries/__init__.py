"""Predefined queries that run each job on a study's stored tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also accept
``out_dir``, which defaults to scratch space kept for the lifetime of the application.
"""
