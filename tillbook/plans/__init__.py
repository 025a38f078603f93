"""Batch jobs, grouped by subject area.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also take `target`, the warehouse root, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs expressible in SQL have a `.sql` file of the same name alongside them.
"""
