"""Structured Streaming jobs that keep a comparison current while the copy arrives.

Keyed jobs aggregate the arriving copy with Spark's checkpointed state
store (update mode: each micro-batch emits only the keys it changed) and
upsert those keys into a bucketed result table with ``foreachBatch``,
rewriting only the buckets the batch touches.  A key's new row depends
only on its state-store row and the static side, so replaying a
micro-batch after a failure writes the same rows again: no row is lost or
counted twice.
"""
