"""Distributed model training, persistence and batch inference on DataFrames."""
