"""Batch jobs and analyses, implemented as functions from extracts to DataFrames."""
