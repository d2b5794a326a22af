"""Stable content hash of an upload line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flockrank.schema import UPLOAD_FIELDS


def row_hash(fields: Sequence[str] = UPLOAD_FIELDS) -> Column:
    """First 16 hex digits of the MD5 of the raw business values joined by '|'.

    A null is written as empty text, so the hash depends only on what the
    line says, never on its file, position or arrival time.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
    return F.substring(F.md5(text), 1, 16)
