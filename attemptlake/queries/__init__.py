"""Predefined queries and jobs. Each takes a session and a data directory and returns a DataFrame.

The data directory is read-only. Jobs that write tables use a new directory under the cluster's
shared checkpoint directory and return the data read back from it.

Where a result can be expressed in SQL, a constant next to the function holds a reference query in
the DuckDB dialect, written for clarity rather than scale. Tests compare each function against it.
"""
