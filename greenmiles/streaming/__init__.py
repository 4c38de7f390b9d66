"""Structured Streaming forms of the batch jobs.

Each stream reads new files of a table, keeps its progress in a
checkpoint and writes through ``foreachBatch`` into tables partitioned by
micro-batch id, so a re-run batch overwrites its own output instead of
adding to it. Each must equal its batch twin once all input is processed.
"""
