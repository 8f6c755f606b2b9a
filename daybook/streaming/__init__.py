"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory. Without ``every``, it processes all
available data and returns the stored result; with ``every``, it keeps running at that trigger
interval. A job restarted on the same directory resumes where it stopped. No job uses a watermark,
because late-arriving rows must never be dropped.
"""
