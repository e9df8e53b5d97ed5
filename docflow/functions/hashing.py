"""Content and identity hashes (hex SHA-256, lower case)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column) -> Column:
    """Hex SHA-256 of a binary column, or of the UTF-8 bytes of a string."""
    return F.sha2(c, 256)


def source_identity(body: Column, identifier: Column) -> Column:
    """Stable identity of a decision: SHA-256 of ``body:identifier``.

    The identifier is used exactly as scraped (untrimmed), so ``' X '`` and
    ``'X'`` are two identities.
    """
    return F.sha2(F.concat(body, F.lit(":"), identifier), 256)


def transformation_identity(source_identity_col: Column, file_hash: Column) -> Column:
    """Key of a processed rendition: ``source_identity:file_hash``."""
    return F.concat(source_identity_col, F.lit(":"), file_hash)
