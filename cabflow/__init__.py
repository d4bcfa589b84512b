"""cabflow: trip-record analytics on Apache Spark.

Batch: raw monthly files -> bronze -> silver (cleaned behind quality gates) -> gold
summaries -> serving tables. Streaming: trip messages -> streaming bronze and dead
letters, and trip messages -> windowed net vehicle flow per zone.
"""

__version__ = "0.1.0"
