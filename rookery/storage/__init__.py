"""Fault-tolerant folder and Parquet table storage that lets jobs resume after a node failure."""
