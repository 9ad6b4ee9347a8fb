"""Structured Streaming jobs.

Each job reads an input table as a stream of files, handles every micro-batch with ordinary
DataFrame code in ``foreachBatch`` and writes that batch's output under ``batch_id=N``. A replayed
batch supersedes its own output, and a restart resumes from the query's checkpoint, so nothing is
lost or counted twice. The published result is derived from all batch outputs.
"""
