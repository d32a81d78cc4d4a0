"""Deterministic surrogate keys that any job can derive without a shared sequence."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column | str) -> Column:
    """Return the lowercase hex MD5 of the concatenated parts, or null if any part is null."""
    return F.md5(F.concat(*parts) if len(parts) > 1 else parts[0])


def key_to_bytes(key: Column | str) -> Column:
    """Convert a surrogate key to 16 bytes to reduce shuffle size, since its hex form compresses poorly."""
    return F.unhex(key)
