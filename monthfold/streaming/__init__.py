"""Structured Streaming jobs that incrementally update stored tables.

Late events are always included, so there is no watermark after which state could be evicted. The jobs
therefore keep their state in the stored tables rather than in Spark's state store: each micro-batch is
aggregated like a small batch job and merged, exactly once, into the affected month partitions.
"""
