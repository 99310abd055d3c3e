"""Column expressions: canonical text, business keys, hash keys, hashdiffs and name shortening."""

from stratavault.functions.hashing import (HashConfig, business_key, canonical_text, hash_diff, hash_key,
                                           zero_key)
from stratavault.functions.text import short_name

__all__ = ["HashConfig", "business_key", "canonical_text", "hash_diff", "hash_key", "short_name", "zero_key"]
