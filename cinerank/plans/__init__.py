"""End-to-end jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that replace
a stage table write it under the session's work folder first and return
the stored copy.
"""
