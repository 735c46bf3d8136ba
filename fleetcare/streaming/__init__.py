"""Structured Streaming versions of ingestion, alerting and per-asset state.

Sources are the same table folders read as file streams with declared schemas.  Sinks
either append through the file sink (exactly once via its commit log) or, for
foreachBatch fan-out and running state, write one attempt folder per micro-batch;
readers keep each batch's latest attempt, so a replayed micro-batch supersedes its
earlier output without deleting anything or counting twice.  Running state is written in
update mode: each micro-batch writes only the keys it changed.
"""
