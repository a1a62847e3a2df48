"""Streaming jobs that incrementally update tables as files and deliveries arrive.

No job sets a watermark, because quotes and corrections can arrive months late and must still be included.
Results are therefore independent of input order, batch boundaries and restarts.
"""
