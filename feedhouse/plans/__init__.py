"""Runnable jobs: each function takes (spark, tables_root, **parameters) and returns a DataFrame."""
