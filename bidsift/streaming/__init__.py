"""Structured Streaming jobs over pages and records as they land.

Both jobs use ``foreachBatch`` with one atomic commit per micro-batch
(staging folder, then rename), keyed by the batch id.  A batch replayed after
a restart finds its commit and is skipped, so the sink is exactly-once on top
of the checkpointed source offsets.  Results are merged on read: the current
view is a grouped aggregate over the committed batches, so no batch rewrites
earlier output and nothing is deleted.
"""
