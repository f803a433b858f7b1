"""Readers and writers: raw CSV lines, Parquet outputs, the table store and JDBC."""
