"""Keeping Silver and report tables current with Structured Streaming.

Every stream reads landed files with a declared schema and a checkpoint, so each file
is processed once across restarts. Sinks are idempotent: a micro-batch that is replayed
after a failure leaves the same tables.
"""
