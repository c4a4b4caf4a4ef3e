"""Structured Streaming sinks that update tables incrementally as files and readings arrive.

Each function takes a streaming DataFrame and returns a ``DataStreamWriter`` with its checkpoint
location set. The caller chooses the trigger and starts the query.

Readings can arrive weeks late and must never be dropped, so a watermark could never evict state.
The output table holds the state instead: each micro-batch reads and rewrites only the affected
partitions (one per month and station bucket), and executors keep no state between batches.
"""
