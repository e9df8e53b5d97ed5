"""File-name-safe path components and the object paths built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docflow.functions.text import WS, strip_ws

#: Characters that may not appear in a path component: the nine characters
#: reserved by common file systems and the C0 controls U+0000..U+001F.
UNSAFE_CLASS = r'[\\/:*?"<>|\x{00}-\x{1f}]'

LANDING_PREFIX = "landing"
PROCESSED_PREFIX = "processed"


def safe_component(c: Column) -> Column:
    """A readable, path-safe form of ``c``.

    Strip outer whitespace, turn each unsafe character into ``_``, collapse
    whitespace runs to one blank, strip outer blanks and dots; an empty result
    becomes ``unknown``. ``UD893/2008: result`` gives ``UD893_2008_ result``.
    """
    cleaned = F.regexp_replace(strip_ws(c), UNSAFE_CLASS, "_")
    cleaned = F.regexp_replace(cleaned, rf"(?U){WS}+", " ")
    cleaned = F.regexp_replace(cleaned, r"^[ .]+|[ .]+$", "")
    return F.when(cleaned == "", F.lit("unknown")).otherwise(cleaned)


def landing_base_path(body: Column, partition_date: Column, identifier: Column, ext: Column) -> Column:
    """``landing/<body>/<yyyy-MM>/<identifier>.<ext>`` on safe components."""
    return F.concat(
        F.lit(LANDING_PREFIX + "/"), safe_component(body), F.lit("/"), partition_date,
        F.lit("/"), safe_component(identifier), F.lit("."), ext,
    )


def landing_versioned_path(
    body: Column, partition_date: Column, identifier: Column, file_hash: Column, ext: Column
) -> Column:
    """Base path with ``--<first 12 hash characters>`` before the extension."""
    return F.concat(
        F.lit(LANDING_PREFIX + "/"), safe_component(body), F.lit("/"), partition_date,
        F.lit("/"), safe_component(identifier), F.lit("--"), F.substring(file_hash, 1, 12),
        F.lit("."), ext,
    )


def processed_path(
    body: Column, partition_date: Column, identifier: Column, file_hash: Column, ext: Column
) -> Column:
    """``processed/<body>/<yyyy-MM>/<hash12>/<identifier>.<ext>``."""
    return F.concat(
        F.lit(PROCESSED_PREFIX + "/"), safe_component(body), F.lit("/"), partition_date,
        F.lit("/"), F.substring(file_hash, 1, 12), F.lit("/"), safe_component(identifier),
        F.lit("."), ext,
    )


def path_month(path: Column) -> Column:
    """The first ``/yyyy-MM/`` segment of an object path, or null."""
    return F.when(
        path.rlike(r"/[0-9]{4}-[0-9]{2}/"),
        F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2})/", 1),
    )
