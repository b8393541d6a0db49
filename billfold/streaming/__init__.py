"""Structured Streaming jobs over delivery files.

Each delivered file arrives as one file in a source folder (one folder per
table). Micro-batches take whole files, oldest first; results are upserted
into keyed Parquet tables by ``foreachBatch`` sinks that are idempotent, so a
batch replayed after a failure rewrites the same rows and a restart from the
checkpoint neither loses nor duplicates anything.
"""
