"""Structured Streaming jobs that incrementally update stored tables as exports and workbooks arrive.

Sales can arrive weeks or months late and must still be counted, so no job uses a watermark. Results are
independent of arrival order, batch boundaries and restarts.
"""
