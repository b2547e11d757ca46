"""Keep a user's columns out of an operator's way, whatever their names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns `used`, and all others inside the one column `record`."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None).cast("int")).alias("record"))


def restored(columns: Sequence[str], *used: str) -> list[Column]:
    """The original `columns`, in order, from rows that `set_aside` made."""
    return [F.col(c) if c in used else F.col("record").getField(c).alias(c) for c in columns]
