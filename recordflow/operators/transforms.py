"""Record-level transforms over topic rows, for batches and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_key_matches_id(df: DataFrame, key: str = "key_text", id_col: str = "id") -> DataFrame:
    """Keep records whose key equals the record id exactly; a null key never matches."""
    return df.where(F.col(key) == F.col(id_col))
