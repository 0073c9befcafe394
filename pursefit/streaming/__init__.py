"""Structured Streaming jobs over landing folders.

Each job reads landed payload files as a file stream with a declared
schema and runs a micro-batch function keyed by the batch id.  Batch
outputs go to ``batch_id`` partitions written with dynamic partition
overwrite, and every batch reads earlier outputs only (``batch_id`` less
than its own), so a batch replayed after a failure rewrites exactly what it
wrote before: restarts neither lose nor repeat rows.
"""
