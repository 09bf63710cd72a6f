"""Structured Streaming jobs.

Each call processes the available data and stops; calling again with the same ``path`` resumes from the
checkpoint. Late rows are never dropped, so no job sets a watermark: state holds only ids and aggregates,
in RocksDB. Output is stored by micro-batch id, which makes replays idempotent.
"""
