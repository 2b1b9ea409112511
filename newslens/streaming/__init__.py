"""Incremental jobs over files as they land, with checkpointed progress.

Each job reads a landing folder with Structured Streaming, one or more files
per micro-batch, and keeps its progress in a checkpoint folder on shared
storage. Sinks are idempotent per batch or deduplicated by key, so a restart
that replays a batch never counts anything twice, and no watermark ever drops
a late record.
"""
