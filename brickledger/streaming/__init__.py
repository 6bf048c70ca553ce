"""Structured Streaming jobs that keep metrics up to date between monthly runs.

Rows can arrive months late or be delivered more than once, and late data must not be dropped, so
no job sets a watermark. Results are independent of arrival order, batch boundaries and restarts.
"""
