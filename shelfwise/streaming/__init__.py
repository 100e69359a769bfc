"""Structured Streaming jobs over arriving raw sales and stock counts.

Each job reads a folder of arriving Parquet files with a declared schema,
keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into tables whose writes are idempotent per micro-batch,
so a restart replays at most the unfinished micro-batch without losing or
doubling rows.
"""
