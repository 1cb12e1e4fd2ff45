"""Incremental jobs built on Structured Streaming.

Corrections can apply to bars of any age, so no job uses a watermark. Instead, each job stores the ordering columns
needed to decide which of two rows takes precedence. This makes results independent of batch boundaries and arrival
order, and makes batch replays idempotent.
"""
