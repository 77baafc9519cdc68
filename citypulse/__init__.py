"""citypulse: city sensor telemetry analytics on Spark.

Reads the sensor and zone registries and the weather and traffic feeds, drops
implausible records, joins and enriches them with time-of-day and weather
features, raises prioritised alerts in batch or from streams, computes daily
zone indicators and writes partitioned datasets, all with DataFrame and
Structured Streaming operations.
"""

__version__ = "0.1.0"
