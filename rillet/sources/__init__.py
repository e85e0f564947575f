"""Inputs: tables, text and reading files, the mixed feed, Kafka frames and
the random-walk generator."""
