"""Readers: raw line tables and files to typed DataFrames."""
