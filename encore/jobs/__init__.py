"""Job entry points.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``<name>.parquet`` each) and returns a DataFrame.  Jobs that have a plain
SQL statement of their result carry it beside their code as a constant
named ``<JOB>_SQL``; the statement reads the same tables as views under
their own names.
"""
