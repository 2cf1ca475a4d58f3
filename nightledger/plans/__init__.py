"""Batch jobs. Each reads its input, writes its output, and returns the output as a DataFrame.

All jobs are safe to rerun after an interruption.
"""
