"""Batch jobs, one package per subject area.

In each package, ``queries`` contains the entry points, which take ``(spark, data_dir)`` and return a DataFrame.
The other modules contain the DataFrame transformations, and the ``.sql`` files give equivalent queries in plain SQL.
"""
