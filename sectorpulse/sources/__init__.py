"""Readers, decoders and encoders for CSV files, order JSON, Kafka and Parquet snapshots."""
