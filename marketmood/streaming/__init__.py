"""Structured Streaming jobs: ingestion, de-duplication, live roll-ups and replication.

Every job takes a ``trigger`` (``{"availableNow": True}`` to process what is there and stop,
``{"processingTime": "2 seconds"}`` for a live micro-batch loop) and a checkpoint location,
so a restarted job resumes where it stopped.  Sinks are idempotent per micro-batch id.
"""
