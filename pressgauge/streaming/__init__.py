"""Structured Streaming jobs that incrementally update tables from a feed of raw events.

Records may arrive out of order and late data is never dropped, so there is no watermark. Each job produces the
same result as the batch job over the same rows, regardless of micro-batch boundaries or restarts.
"""
