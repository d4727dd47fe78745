"""Streaming jobs. Each maintains tables in ``output_dir`` and returns its main table when it stops.

By default a job processes the available files and stops; ``Pace(poll_seconds=...)`` keeps it running.
When restarted with the same ``output_dir``, it resumes from its checkpoint without data loss or duplicates.
"""
