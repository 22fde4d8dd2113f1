"""Structured Streaming jobs.

Every job reads files as they arrive in a folder (declared schemas, no
inference), keeps its progress in a checkpoint folder so that a restart
neither loses nor repeats input, and returns the started ``StreamingQuery``.
By default a job processes what is available and stops (``availableNow``);
pass ``trigger={"processingTime": "1 minute"}`` to keep it running.
"""
