"""Jobs. Each takes a session and a data folder, composes operators and returns its result as a DataFrame.

A job that writes files also takes ``output_dir``; without one it writes to a fresh shared folder. A module
lists its jobs in ``__all__``, and its ``*_sql`` neighbour restates them in plain DuckDB SQL for the tests.
"""
