"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every job reads the landed Parquet tables it needs from ``source_dir``,
builds its plan lazily and returns the result DataFrame; jobs that publish
tables also write them (see ``tarmac.plans.warehouse``).
"""
