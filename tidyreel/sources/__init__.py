"""Readers and writers for Parquet tables, CSV inputs, dump files and published outputs."""
