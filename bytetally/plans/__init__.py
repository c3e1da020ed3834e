"""Runnable jobs and reports, each a function of a Spark session and a table folder.

A table folder holds one Parquet table per name (``usage_messages``,
``usage_archive``, ``user_metadata``, ``new_users``, ``published_hourly``,
``published_quota``). Jobs that write put their output in a fresh folder under
the session's ``spark.checkpoint.dir`` and return a DataFrame over the result.
"""
