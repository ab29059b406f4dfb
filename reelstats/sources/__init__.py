"""Readers: the Parquet catalogue, the text dump, CSV uploads held in a table
or as files, and relational tables over JDBC."""
