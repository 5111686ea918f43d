"""Structured Streaming jobs built from the batch operators.

Every job reads landed files as a file stream, checkpoints its progress, and
writes through ``foreachBatch`` into outputs keyed by the micro-batch id or by
the answer's ``as_of``, so a replayed micro-batch overwrites what it wrote
before instead of adding to it.
"""
