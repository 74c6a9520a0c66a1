"""Batch jobs that read an input path and write to an output path. Most also return the result as a DataFrame."""
