"""Sales analytics for a digital music store, built on Apache Spark.

Every report and job takes ``(spark, source)`` and returns a DataFrame. ``source`` is either the
directory containing the store's tables or a :class:`Store`.
"""

from tillroll.sources.store import Source, Store, StoreError

__all__ = ["Source", "Store", "StoreError"]
