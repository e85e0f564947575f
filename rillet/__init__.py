"""rillet: sensor-reading and text analytics as Spark DataFrame jobs.

Sliding and tumbling window aggregates per sensor, jump detection, value
changes and sustained-rise alerts, watermarks and late data, word counts,
and the sources and sinks around them (text and reading files, a mixed JSON
feed, Kafka frames, a seeded random-walk generator) -- for batch tables and
Structured Streaming alike.
"""

__version__ = "0.1.0"
