"""Readers for the tables, history CSV files and the envelope stream, and idempotent writers."""
