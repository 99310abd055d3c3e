"""Data Vault 2.0 loading and construction-site marts as plain Spark DataFrame jobs.

Landing feeds are staged (business keys, SHA-1 hash keys, hashdiffs), loaded into append-only hubs, links,
satellites, multi-active satellites and effectivity satellites, and turned into current-state views and marts.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
