"""Structured Streaming jobs: landed feed pages, rolling daily counts and request scoring.

None of them uses a watermark: late records must still count,
so old days are updated whenever their rows arrive.  Progress and aggregation
state live in each query's checkpoint folder; restarting from it neither
loses nor repeats rows.
"""
