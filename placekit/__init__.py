"""placekit: enrichment of address registries on Apache Spark.

Flattens a country / province / district / town / street / building hierarchy into address
texts, finds buildings that lack coordinates or a postal code, resolves them through a lookup
table or a pluggable provider, remembers postal misses so that they are retried only when the
text changes, backfills postal codes into a downstream export, and keeps all of it current
from an edit feed with Structured Streaming.
"""
