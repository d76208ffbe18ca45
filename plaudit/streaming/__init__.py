"""Structured Streaming versions of the payload jobs.

All queries read landed payload files as a file stream with a declared
schema and keep a checkpoint in the shared checkpoint folder.  Sinks are
exactly-once: the plain ingest uses Spark's file sink, whose commit log
skips replayed batches; the other queries use ``foreachBatch`` writers that
overwrite the partition of their own checkpoint and batch, so a replayed batch replaces
its earlier, possibly partial, output instead of adding to it.
"""
