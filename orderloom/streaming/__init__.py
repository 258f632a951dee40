"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job stores its tables and checkpoint under ``output`` and resumes from that checkpoint when
restarted with the same directory. Writes are keyed by micro-batch ID, so replaying a batch after
a crash is idempotent.

No job sets a watermark. Orders can arrive months late and must still be counted, and a single
far-future placeholder date would advance the watermark past every real order.
"""
