"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a folder, and returns the running query. The
folder contains both the checkpoint and the output tables, which can be read at any time with
``Store(spark, folder).read(TABLE)``. A job restarted on the same folder resumes with exactly-once semantics.

With a trigger ``interval`` such as ``"1 minute"``, a job runs indefinitely; without one, it processes the
available data and stops. No job sets a watermark, because late data must never be dropped.
"""
