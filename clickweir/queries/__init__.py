"""Predefined jobs that run on a folder of the service's tables.

Each job takes ``(spark, folder)`` and returns a DataFrame. Jobs that write output use a new subfolder
of the session's shared checkpoint directory and read their result back from there. Most jobs have a
``.sql`` file of the same name with an independent reference implementation in DuckDB SQL.
"""
