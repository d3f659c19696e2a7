"""Structured Streaming jobs that update lake tables as files arrive.

Late data must never be dropped, so watermarks cannot be used to evict entries from Spark's state store. The jobs keep
their state in lake tables instead, where each micro-batch reads only the state it affects. Every write is keyed by
batch ID, so it is idempotent when Spark replays a batch after a restart.
"""
