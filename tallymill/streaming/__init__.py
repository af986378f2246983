"""Tables updated incrementally from incoming files with Structured Streaming.

No query sets a watermark, so rows may arrive arbitrarily late. The result always matches a batch job
over all data seen so far, regardless of batch size, arrival order or restarts.
"""
