"""A plan fence: a no-op step that Catalyst cannot see through.

``fence(df)`` returns the same rows and columns behind a generator over a
one-element array. Catalyst cannot push filters through it or prune the
columns under it. That is used in two places:

* after parsing, so a filter on a computed column (``reason``) is not moved
  below the projection that computes it with the expression copied into the
  filter, which would split each line and parse its numbers many times;
* after a shuffle that two branches consume, so both branches keep the same
  subtree below the fence and the shuffle is reused instead of recomputed
  with differently pruned columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """``df`` unchanged, behind a step filters and column pruning stop at."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
