"""Readers and writers: store snapshots, tab-separated text, Parquet, SequenceFiles."""
