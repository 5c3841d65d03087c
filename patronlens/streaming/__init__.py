"""Structured Streaming jobs that incrementally update published tables as data arrives.

Each ``start_*`` function takes a landing directory (or any streaming DataFrame) and an output location, and returns
the running query. Without ``every`` it processes the available data and stops; with ``every="5 minutes"`` it runs
on a processing-time trigger. Restarting with the same output resumes from the checkpoint.

None of the jobs sets a watermark: late orders are never dropped, and duplicate orders are counted once.
"""
