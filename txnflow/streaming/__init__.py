"""Structured Streaming forms of landing, validation and statistics.

Every stream reads a folder of Parquet feed files with a checkpoint, which
alone decides what is new, and does its work in ``foreachBatch``. Each
micro-batch writes its outputs into folders keyed by its epoch, replacing an
earlier attempt of the same epoch, and reads only epochs before its own; so
a restart at any point neither loses nor doubles rows.
"""
