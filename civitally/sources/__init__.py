"""Readers and writers: Parquet directories, databases, ledgers, open data, exports and results."""
