"""Whole jobs over a folder of tables: each function takes ``(spark, folder)``.

``folder`` holds the pipeline's tables as ``<name>.parquet``. Jobs that write
(results, ledgers, logs, landed objects, stream checkpoints) do so under a new
folder below the session's ``spark.checkpoint.dir``.
"""
