"""Streaming jobs. Each updates a table and returns it after processing all available input.

Ticks can arrive weeks late and must never be dropped, so no watermarks are used. State is kept
on disk, in tables or in Spark's RocksDB state store, rather than in executor memory.

Set `every` to a trigger interval, such as `"1 minute"`, to keep a job polling for new input.
A job restarted with the same `out_dir` resumes from its checkpoint.
"""
