"""Structured Streaming jobs over landing folders of order files.

Every stream reads its folder with the declared ``orders_raw`` schema, keeps
its progress in a checkpoint folder on shared storage, and writes through
sinks that make a re-executed micro-batch harmless: the built-in file sink
(exactly-once through its commit log) or ``foreachBatch`` writers that
overwrite the partition named after the micro-batch's epoch. A stream can
therefore be stopped after any micro-batch and restarted from its checkpoint
without losing or duplicating rows.
"""
