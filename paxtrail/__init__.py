"""paxtrail: airport passenger-data processing on Spark.

Cleans booking, check-in, security, boarding and arrival feeds, stitches the
departure stages into passenger journeys, decodes labels and alert flags, keeps
published tables current with keyed merges and streams, and produces traffic
reports and console-style queries. Everything runs as Spark DataFrame, SQL or
Structured Streaming plans.
"""

__version__ = "0.1.0"
