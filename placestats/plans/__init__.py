"""End-to-end jobs.

Every job exists at two levels: a function of DataFrames, for callers that
load their own inputs, and a function of ``(spark, folder)`` that reads the
named Parquet tables of one folder and returns the result DataFrame lazily.
"""
