"""swipecheck: card-transaction screening on Spark.

Builds per-user spending profiles from a transaction history, scores each
incoming transaction by how familiar its category, vendor and amount are,
approves or rejects it, loads JSON and delimited message topics into tables
and answers reporting queries over the stored decisions.  Everything is a
DataFrame transform, so the same code runs in batch jobs and inside
Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
