"""The queries, as functions from DataFrames to DataFrames.

Each module also has ``run_*`` functions taking ``(spark, base_dir)`` that
read the source tables of a folder and apply the query with its defaults.
"""
