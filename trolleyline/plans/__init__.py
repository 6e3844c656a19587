"""Job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output accept a `target` directory, which can be any Hadoop-compatible URI, and create their
outputs under it. If `target` is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""
