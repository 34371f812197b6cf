"""Batch jobs that write to an output directory.

A rerun adds a new commit that supersedes the previous one, so a failed rerun loses no data and jobs
never delete files. External tools can use ``sources.versions.get_current_paths`` to find the
directories to read.
"""
