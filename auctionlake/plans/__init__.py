"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
output also accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
