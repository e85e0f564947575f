"""DataFrame-to-DataFrame operators: windows, text, ordered scans, alerts,
lateness and deduplication."""
