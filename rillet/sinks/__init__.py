"""Outputs: text lines, Kafka frames and keyed upsert tables."""
