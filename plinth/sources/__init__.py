"""Readers and writers: Parquet tables, delimited text, JSON, ORC, Avro and message topics."""
