"""Streaming jobs that incrementally update stored tables as interviews, corrections and files arrive.

Field data can arrive months late and out of order, and no row may be dropped, so no job uses a watermark.
Results are independent of micro-batch boundaries and restarts.
"""
