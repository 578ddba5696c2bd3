"""Queries and jobs over the extracts; each query takes (spark, folder) and returns a DataFrame."""
