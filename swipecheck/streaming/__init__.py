"""Structured Streaming jobs over message topics.

Sinks are written per micro-batch into a ``batch_id=N`` partition that the
batch overwrites, so a batch replayed after a restart replaces its own output
instead of adding to it; offsets and state come back from the checkpoint.
"""
