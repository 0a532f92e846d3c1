"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive days late and must not be dropped, so no job uses a watermark. Job state (distinct
rows, totals or sessions) is kept in Spark's keyed state store on executor disks and checkpointed
to shared storage. Each micro-batch accesses only the state for its own keys and appends the
changed rows to the job's table.
"""
