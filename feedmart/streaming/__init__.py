"""Structured Streaming jobs that follow the raw zone as data lands.

Each job takes a streaming DataFrame (from ``spark.readStream``), an output folder and a
checkpoint folder, starts the query and returns the ``StreamingQuery``. Exactly-once
output rests on Spark's checkpoint plus either the file sink's commit log or a ledger of
committed micro-batches, so a restart neither loses nor repeats data.
"""
