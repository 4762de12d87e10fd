"""Jobs: one function per query, taking ``(spark, data_dir, ...)``.

Each job reads the Parquet tables it needs from ``data_dir`` (one
``<table>.parquet`` per table) with fixed schemas, runs the operators and
returns a DataFrame.  Jobs that write files put them under ``out_dir`` or,
when it is not given, a fresh folder under the session's shared checkpoint
folder, and return what they read back.
"""
