"""Rental-shop analytics, feed ingestion and exports as Spark DataFrame jobs.

``reelstat.operators`` holds the DataFrame operators, ``reelstat.plans`` the
runnable jobs over a folder of tables, ``reelstat.sources`` readers, writers
and landed zones, ``reelstat.streaming`` the Structured Streaming jobs and
``reelstat.functions`` column helpers.
"""
