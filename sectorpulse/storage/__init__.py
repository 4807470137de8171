"""Parquet tables that remain consistent across job failures and retries."""
