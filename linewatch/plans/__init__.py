"""Batch jobs. Each takes a SparkSession and a source folder and returns its result as a DataFrame.

Jobs that persist tables also take a `target` folder. If it is omitted, they write to a new scratch folder
under `spark.checkpoint.dir`. The `sql` folder contains the plain SQL reference queries used by the tests.
"""
