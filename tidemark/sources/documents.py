"""Document collections (nested, dynamic schema) as DataFrames.

A document store maps onto a DataFrame with a declared nested schema: absent
fields read as NULL, an absent sub-document reads as a NULL struct (distinct
from a present one with NULL fields), and fields the schema does not name, at any
depth, are kept as they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.functions.nested import merge_types


def read_documents(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Read documents at ``path`` in ``fmt`` (``parquet``, ``json``, ...).

    With ``schema`` the declared fields are read with those types and missing
    ones come back NULL.  Fields of the files that the schema does not declare
    follow them, inside nested documents as well, whichever files have them.  To
    find these, the footers of all Parquet files are read, and text formats such
    as JSON are read once more.
    """
    reader = spark.read.format(fmt).option("mergeSchema", "true")
    if schema is None:
        return reader.load(path)
    declared = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    stored = reader.load(path).schema
    known = T.StructType([f for f in stored.fields if f.name != "_corrupt_record"])
    return spark.read.format(fmt).schema(merge_types(declared, known)).load(path)
