"""Whole jobs over a folder of input tables.

Each public function takes a Spark session and the folder holding the input
tables (``<folder>/<table>.parquet``), runs one job and returns its result as
a DataFrame.  Jobs that store something (a model, a corpus, a log) write it
under the shared folder of ``newsroute.workspace`` unless a path is given.
"""
