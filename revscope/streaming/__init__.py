"""Structured Streaming jobs that incrementally update tables as records arrive.

Records can arrive or be redelivered months late, and these jobs guarantee the same result regardless
of arrival order. They therefore use no watermarks, which would drop late data. State is stored in
RocksDB or in the job's own tables, and each job documents how its state grows.
"""
