"""Structured Streaming versions of the jobs.

Sources are folders (or glob patterns) of Parquet files holding the same rows as the
batch tables; new files are picked up as they land.  Every job keeps a checkpoint, so a
stopped job resumes from the last committed batch without losing or repeating input.
"""
