"""Runnable jobs over a folder of record tables.

Every job takes ``(spark, data_dir)``: it reads the tables it needs from
``<data_dir>/<table>.parquet``, runs its operators, and returns a DataFrame
(jobs that write outputs do so under a fresh folder in the shared work
area and return what they wrote, read back).
"""
