"""Spark-native analytics for electric-vehicle telemetry.

Turns landed telemetry frames and the vehicle database's change log into
detail streams, per-vehicle event flags, tumbling-window summaries, dimension
tables and daily fleet reports, in batch and as Structured Streaming jobs.
"""
