"""Structured Streaming jobs over a growing postings table or change feed.

By default a job processes all available files and returns its stored result. When restarted with
the same ``output_dir``, it resumes from its checkpoint. Given a :class:`~runner.Pace` with
an interval, it keeps running.
"""
