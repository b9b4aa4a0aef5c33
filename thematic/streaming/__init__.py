"""Structured Streaming jobs that keep stored results current as landed rows arrive.

Each job reads a landing folder as a file stream and folds every micro-batch
into its output with ``foreachBatch``. Spark's checkpoint records which files
were consumed; each job's own state (landed rows, output buckets) is written
so that replaying a batch after a failure rewrites the same partitions and
changes nothing.
"""
