"""Relational operators of the pipeline, each a function of DataFrames."""
