"""Structured Streaming jobs over arriving event and prediction files.

Sources are folders that producers add files to (arrival order = file order).
Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off; sinks are idempotent (file sink with its own commit log, or
one folder per micro-batch id that a replayed batch simply rewrites).
"""
