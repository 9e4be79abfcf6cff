"""Structured Streaming jobs over the scoring feed and the landing zone.

Every job runs with a checkpoint on shared storage and writes through a sink
that is idempotent per micro-batch (file sink, or ``foreachBatch`` writing
one partition per epoch), so a restart neither loses nor double-counts input.
"""
