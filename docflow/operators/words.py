"""Texts in composed form, and two texts compared by their words."""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType


def word_changes(previous: str, current: str) -> tuple[int, int]:
    """Words of ``current`` beyond their count in ``previous``, and the reverse."""
    before, after = Counter(previous.split(" ")), Counter(current.split(" "))
    del before[""], after[""]
    return (after - before).total(), (before - after).total()


WORD_CHANGES = StructType([StructField("added", LongType()), StructField("removed", LongType())])


@pandas_udf(WORD_CHANGES)
def word_changes_udf(previous: pd.Series, current: pd.Series) -> pd.DataFrame:
    """Arrow-batched :func:`word_changes` over two text columns without nulls."""
    return pd.DataFrame([word_changes(p, c) for p, c in zip(previous, current)], columns=["added", "removed"])


@pandas_udf(StringType())
def composed_udf(texts: pd.Series) -> pd.Series:
    """Texts in composed form (NFC), which Spark has no function for."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


# Python workers may not have this package installed: ship this module's
# functions and classes by value inside the task closures.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
