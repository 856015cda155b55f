"""Business jobs and reports, composed from the operators.

Each domain's modules operate on DataFrames. Its ``queries`` module runs them on a folder of
Parquet tables, and its ``sql`` folder contains the equivalent queries in plain SQL.
"""
