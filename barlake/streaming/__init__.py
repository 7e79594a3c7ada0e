"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data must never be dropped, so no job uses a watermark. Spark's state store would therefore grow without
bound, so state is kept in time-partitioned tables instead, and each micro-batch reads only the partitions it
affects. All writes are idempotent, so a micro-batch replayed after a failure takes effect only once.

Each job takes a streaming DataFrame and a dedicated directory, processes all available data, and returns. When
called again with the same directory, it resumes from its checkpoint.
"""
