"""Structured Streaming jobs that incrementally update tables and reports.

Each job takes a streaming DataFrame and a directory for its tables and checkpoint. A job restarted
on the same directory resumes from its checkpoint without losing or duplicating rows.
"""
