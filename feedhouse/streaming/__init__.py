"""Incremental jobs on Structured Streaming.

Each job reads fetch attempts as a file stream and handles every micro-batch
with ``foreachBatch``. Outputs and carried state are written per batch id
(``<name>/batch_id=<n>``) with overwrite, so a batch replayed after a failure
rewrites its own output instead of adding to it, and the state a batch reads
is that of the batches before it only. The checkpoint records which input
files were handed to which batch, so a restart neither repeats nor skips.
"""
