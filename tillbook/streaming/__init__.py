"""Structured Streaming jobs that incrementally update tables as sales arrive.

No job uses a watermark, because late sales must always be counted. Totals and the bridge's key
combinations are kept in Spark's state store. Sale key sets grow with the data, so they are kept in
the output tables instead. Each table commits its last micro-batch ID atomically with the rows,
which makes replays after a restart idempotent. Each output must be written under exactly one
checkpoint.
"""
