"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A side of a join is broadcast up to this many narrow rows (some tens of MB); beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after counting that it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def fold_case(text) -> Column:
    """Lower-case the letters A to Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose id is not among ``ids`` (one column); rows with a null id stay."""
    drop = ids.select(F.col(ids.columns[0]).alias("_dropped_id")).distinct()
    return df.join(broadcast_if_small(drop), F.col(id_col) == F.col("_dropped_id"), "left_anti")
