"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

A job that stores tables takes an ``output`` folder; without one it uses a new place in the
session's checkpoint folder. A module ``<topic>_sql`` states the same results as DuckDB SQL,
which the tests compare the jobs with.
"""
