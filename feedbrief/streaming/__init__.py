"""Structured Streaming jobs that update tables incrementally as input arrives.

No job uses a watermark: polls arrive late and feeds publish dates far in the future, so any watermark
would drop valid rows. Each job produces the same table regardless of how its input is batched, ordered
or redelivered, and replaying a batch after a restart is idempotent.

Every job returns a ``DataStreamWriter``. Start it with a checkpoint and any trigger, or pass
it to :func:`feedbrief.streaming.runner.run_available_now`.
"""
