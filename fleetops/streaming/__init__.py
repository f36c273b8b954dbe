"""Structured Streaming versions of the incremental jobs.

Each job takes a streaming DataFrame of a fleet table (for example
:func:`fleetops.sources.tables.read_stream` over a landing folder) and starts
a query with a checkpoint.  Sinks are idempotent per micro-batch: a batch
writes a version or folder named by its batch id, so a batch replayed after a
failure rewrites the same output instead of adding to it.
"""
