"""Readers and writers: the Parquet tables that hold the parsed lines of the
input files, the raw sharded files themselves (CSV, TSV, JSON Lines, text) and
the per-shard file sinks."""
