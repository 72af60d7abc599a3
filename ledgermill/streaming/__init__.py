"""Structured Streaming jobs that incrementally update tables as input arrives.

Each job is a class with `start(...)`, which takes streaming DataFrames, and `result()`, which reads the output
committed so far. Results do not depend on micro-batch boundaries, arrival order or restarts, and late data is never
dropped. That rules out watermarks, so state grows with key cardinality: use the RocksDB state store for large streams.

All state is managed by Spark's stateful operators. The output directory holds only results, and each micro-batch
reads and rewrites only the partitions it changes.
"""
