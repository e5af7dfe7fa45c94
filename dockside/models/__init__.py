"""The bronze, silver and gold transformations, as plain functions from DataFrames to DataFrames."""
