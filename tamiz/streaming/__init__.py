"""Structured Streaming versions of the jobs, reading from watched directories.

No stream uses a watermark, because late rows must never be dropped. Micro-batch writes are
idempotent, so a stream can restart after any interruption without losing or duplicating rows.
"""
