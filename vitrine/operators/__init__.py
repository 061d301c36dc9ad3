"""Mart, report, ingest and model operators: DataFrames in, DataFrame out."""
