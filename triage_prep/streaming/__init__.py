"""Structured Streaming jobs over directories of incoming Parquet files.

Each job module exposes ``start``, which takes streaming DataFrames and the job directory, and
``read``, which returns the output stored there. The directory also holds the stream's checkpoint,
so a job restarted on the same directory resumes without losing or duplicating rows.

No job drops late rows, and only the random sample depends on micro-batch boundaries.
"""
