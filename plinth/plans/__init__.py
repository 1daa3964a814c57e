"""The jobs: one function per query, ``(spark, data_dir, **parameters) -> DataFrame``.

``data_dir`` is a folder holding the domain tables as ``<table>.parquet``.  Functions build
lazy plans; jobs that must write files, tables or stream outputs do so before returning and
return a read of what they wrote.
"""
