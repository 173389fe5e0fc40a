"""Row fingerprints for comparing wide rows without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns`` as two bigint columns.

    Spark's hash functions skip nulls, so each column's null flag is also hashed to distinguish (null, 'x')
    from ('x', null).
    """
    hash_args = ", ".join(f"`{column}` IS NULL, `{column}`" for column in columns)
    return {
        name: F.expr(f"xxhash64({seed}, {hash_args})")
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }
