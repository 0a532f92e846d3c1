"""Incremental jobs that merge each new batch into stored tables without reprocessing history.

Each module has a function that writes one batch to a store, and a ``run_*`` job that wraps it.
Writes are idempotent by batch name: a committed batch is skipped, and an interrupted batch is not
visible to readers and can be safely retried.
"""
