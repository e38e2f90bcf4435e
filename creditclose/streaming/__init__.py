"""Structured Streaming jobs that incrementally update output tables.

Data can arrive months late and must still be processed, so none of these jobs uses a watermark.
Results do not depend on arrival order or micro-batch boundaries.
"""
