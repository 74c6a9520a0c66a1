"""Analysis plans. Each transforms input DataFrames into a DataFrame, independently of storage paths."""
