"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and a directory, processes all available input, and returns
its table. Rerun it with the same directory to resume from the offsets checkpointed there. Writes
are keyed by batch ID, so replaying a batch after an interruption is idempotent. No job uses a
watermark, because user events must be processed no matter how late they arrive.
"""
