"""Structured Streaming jobs over landing folders.

Every job reads a landing folder as a file stream under a declared schema and
keeps its progress in a checkpoint folder, so it can be stopped at any point
and started again without losing or repeating input.  Jobs that maintain
tables do so in ``foreachBatch`` with writes keyed by the batch id, which
makes a replayed batch overwrite its own earlier, partial output instead of
adding to it.
"""
