"""String expressions: dated file names and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import as_date


def dated_name(prefix: str, day, suffix: str) -> str:
    """``prefix`` + ``yyyy-MM-dd`` of ``day`` + ``suffix``, e.g. a daily export file name."""
    return f"{prefix}{as_date(day).isoformat()}{suffix}"


def object_key(path: Column | str) -> Column:
    """The base name of a path: the text after its last ``/``, byte for byte."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)
