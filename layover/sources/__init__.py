"""Readers and writers.

Readers accept either raw files (a file, a directory or a glob) or a Parquet table with the same
content. Writers fail if the path already exists; outputs that are meant to be replaced are stored
as numbered versions.
"""
