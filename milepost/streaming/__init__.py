"""Streaming jobs. Each processes all available input in micro-batches and then returns.

When rerun with the same location, a job resumes from its checkpoint. No watermarks are used,
because late-arriving rows must never be dropped.
"""
