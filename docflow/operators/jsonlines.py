"""ASCII-only JSON lines.

Spark's ``to_json`` writes non-ASCII characters as they are. Log shippers and
terminals that expect ASCII need ``\\uXXXX`` escapes (surrogate pairs above
U+FFFF), which is what :func:`ascii_json` adds. Only rows that contain a
non-ASCII character go through Python; all others pass unchanged in the JVM.
"""

from __future__ import annotations

import json

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _escape_non_ascii(lines: pd.Series) -> pd.Series:
    return lines.map(lambda s: None if s is None else json.dumps(json.loads(s), ensure_ascii=True))


def ascii_json(line: Column) -> Column:
    """The JSON text ``line`` with every non-ASCII character escaped."""
    return F.when(line.rlike(r"[^\x{00}-\x{7F}]"), _escape_non_ascii(line)).otherwise(line)


# Python workers may not have this package installed: ship this module's
# functions and classes by value inside the task closures.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
