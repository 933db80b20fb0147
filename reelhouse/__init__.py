"""reelhouse: a layered (bronze, silver, gold) movie and TV catalogue built on Spark.

The package turns landed API responses (paged lists, per-movie documents, daily id
exports) into typed bronze tables, refines them into silver history tables and publishes
gold dimensions, facts and reports. Every transform is a plain DataFrame function; the
``plans`` modules wire them to tables on storage.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session", "schemas"]
