"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``), and returns the job's result as a DataFrame.
Jobs that land files write them into a fresh folder under the session's
shared checkpoint folder and return what they read back.
"""
