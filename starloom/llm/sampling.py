"""Samples of bounded size for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, wanted: int, total: int, *columns: str) -> DataFrame:
    """About ``wanted`` of ``total`` rows, always the same ones, chosen by a hash of ``columns``.

    Rows that agree in all of them are chosen or left out together, so they
    should tell copies of a text apart.
    """
    if total <= wanted:
        return rows
    return rows.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 32)) < int((1 << 32) * wanted / total))
