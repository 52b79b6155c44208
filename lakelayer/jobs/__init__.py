"""Runnable jobs.

Each job takes a session and the folder holding its input tables
(``<root>/<table>.parquet``), writes the layers it owns under a fresh folder
of the session's shared work root, and returns the resulting table.
"""
