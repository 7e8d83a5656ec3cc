"""feedconform: validate, conform and combine semi-structured data feeds on Spark.

Feeds of XML elements and JSON records are checked and coerced against Avro
record contracts with native Spark expressions, split into valid and rejected
records (each rejection with its reasons and untouched payload), profiled,
left-joined and exported as JSON Lines - in batch or as streams.
"""

__version__ = "0.1.0"
