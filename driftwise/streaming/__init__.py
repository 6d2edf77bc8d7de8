"""Incremental, restartable jobs over tables that grow by appended files.

Each stream is a Structured Streaming file source drained by ``foreachBatch``.
Every micro-batch writes under a ``batch_id`` partition with dynamic
partition overwrite, so a batch that Spark replays after a failure rewrites
exactly the rows it wrote before: nothing is lost or doubled across stops.
"""
