"""Runnable jobs: each takes a session and the folder holding the tables and
returns its result as a DataFrame."""
