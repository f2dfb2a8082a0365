"""Structured Streaming jobs. Each function starts one and returns its `Job`.

This package distinguishes two terms. A *batch* is a fixed event-time interval, identified by its
end time, `batch_ms`. A *micro-batch* is the data Spark reads in one trigger: a fraction of a batch
on a live stream, or a year of batches in a replay. Results depend only on batches, so they are the
same regardless of input order or micro-batch boundaries.
"""
