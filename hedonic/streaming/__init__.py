"""Structured Streaming versions of the analyses.

Every job reads its input as a stream, keeps its state in Spark's state store
under a checkpoint folder (so a restart resumes without losing or repeating
input), and writes its result table to an output folder from ``foreachBatch``
keyed by batch id, so a replayed batch overwrites rather than duplicates.
"""
