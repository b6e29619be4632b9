"""Structured Streaming jobs that update tables incrementally.

Revisions can arrive weeks late and must still be applied, so no job sets a watermark. Each job produces
the same final table regardless of arrival order, batch boundaries or restarts.
"""
