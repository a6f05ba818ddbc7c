"""Continuous forms of the jobs, on Structured Streaming.

Every query takes a streaming DataFrame and a checkpoint folder and returns a
started ``StreamingQuery``; sinks are either the exactly-once file sink or a
``foreachBatch`` writer that is safe to replay.
"""
