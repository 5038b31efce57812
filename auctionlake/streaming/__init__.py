"""Incremental jobs built on Structured Streaming.

Each module has a class whose `start` returns the running query and whose `read` returns the output
written so far, and a job function that processes all available input once and returns the result.
A second run with the same `out_dir` resumes from the checkpoint.

Snapshots can arrive days late and must still be processed, so no stream sets a watermark.
"""
