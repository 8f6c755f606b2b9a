"""Batch jobs. Each takes its inputs and output directories, writes its result and can be rerun."""
