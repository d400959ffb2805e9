"""Structured Streaming jobs that maintain live views of the feed.

Readings can arrive weeks late and none may be dropped, which rules out a watermark. Without one,
Spark's built-in streaming state would grow without bound on the executors. These jobs therefore
persist their state in tables, to which each micro-batch appends its partial aggregates.
"""
