"""Runnable jobs.

Every job takes a session and the folder holding the raw tables
(``trip_rows``, ``archive_lines``, ``status_messages``, ``status_feed``,
``info_feed``, ``status_archive``, each as ``<name>.parquet``) and returns the
result DataFrame of one analysis.  Jobs that keep tables write them under the
session's warehouse folder and register them by name.
"""
