"""Operators for preparing text corpora for model training, each a job on Spark DataFrames."""
