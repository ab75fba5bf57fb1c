"""End-to-end jobs.

Each job takes a SparkSession and an input location, usually a `data_dir` of tables, and returns a DataFrame.
Jobs that write files also take an `output_dir`; if it is omitted, batch jobs write to a new directory under
`spark.checkpoint.dir`. `fitting` and `report` contain the steps shared by the training jobs.
"""
