"""Structured Streaming jobs that keep reports current as new log files arrive.

Every job reads its input with the file stream source, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes each micro-batch to a partition of
its own. Readers take one complete attempt per batch, so a restart from the checkpoint
never double counts, and nothing is overwritten.
"""
