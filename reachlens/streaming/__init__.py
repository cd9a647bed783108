"""Incremental maintenance of keyed tables from arriving events.

Each keyed table is stored merge-on-read: every merged batch is reduced to
one row per key (or per key and user, where distinct users are counted) and
written as its own partition, named by the batch id.  The current table is the
reduction of all partitions.  Because each table's merge is associative,
commutative and idempotent per batch (latest time, best row, sums of per-batch
counts, distinct pairs), the result does not depend on how events were split
into batches, and re-writing a batch under its id replaces it instead of
adding it twice.  Structured Streaming drives the batches with a checkpoint,
so a restarted query resumes after the last committed batch.
"""
