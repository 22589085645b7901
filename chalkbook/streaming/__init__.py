"""Streaming jobs that incrementally update tables as entries and uploads arrive.

Manually entered logs can be backdated by weeks, so no job sets a watermark or drops late data.
The final results are independent of arrival order, batch boundaries and restarts.
"""
