"""Jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` (plus optional parameters), reads the
tables it needs from ``data_dir`` and returns a DataFrame.  Jobs that
publish tables write them under ``out_dir`` (default: a fresh folder below
the session's checkpoint folder) and return what they wrote, read back.
"""
