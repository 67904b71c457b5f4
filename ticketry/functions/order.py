"""Reproducible row ordering keys that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(row_id: Column, seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>:<row_id>'; the same in every engine and run."""
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
