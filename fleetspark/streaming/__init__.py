"""Continuous versions of the batch jobs, on Structured Streaming.

Late rows are never dropped, so no watermark discards data. Where results need state
that native streaming operators cannot express (duplicates that arrive hours apart,
ids quarantined after their event became a vehicle's state), a ``foreachBatch`` sink keeps
that state in Parquet tables partitioned by micro-batch id. Each micro-batch overwrites
only its own partition, so a micro-batch replayed after a restart replaces its earlier
attempt instead of adding to it; the query checkpoint makes the source resume where it
stopped.
"""
