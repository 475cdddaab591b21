"""Structured Streaming jobs: running enrolment totals, restartable ingest, streaming name flattening.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: sources are replayed from committed offsets and each
micro-batch's output is written idempotently.
"""
