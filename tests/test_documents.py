"""Fields that no schema declares, at any depth, stay with their documents."""

from __future__ import annotations

import json

import pytest

from tidemark.operators.archive import upsert_by_key
from tidemark.sources.documents import read_documents

DECLARED = "_id BIGINT, user_info STRUCT<plan: STRING>, tags ARRAY<STRUCT<name: STRING>>"


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_undeclared_fields_survive_reading_and_upserts(spark, tmp_path, fmt):
    doc = {"_id": 1, "user_info": {"plan": "free", "referrer": "mail"}, "tags": [{"name": "a", "color": "red"}], "note": "x"}
    (tmp_path / "in.json").write_text(json.dumps(doc))
    path = str(tmp_path / "docs")
    spark.read.json(str(tmp_path / "in.json")).write.format(fmt).save(path)
    docs = read_documents(spark, path, DECLARED, fmt)
    assert docs.first().asDict(recursive=True) == doc
    archive = spark.createDataFrame([(1, ("paid", 3), None), (2, ("paid", 4), None)],
                                    "_id BIGINT, user_info STRUCT<plan: STRING, level: INT>, tags ARRAY<STRUCT<name: STRING>>")
    for _ in range(3):
        archive = upsert_by_key(archive, docs, "_id")
    rows = {r._id: r.asDict(recursive=True) for r in archive.collect()}
    assert rows[1]["user_info"] == {"plan": "free", "level": None, "referrer": "mail"} and rows[1]["tags"] == doc["tags"]
    assert rows[2]["user_info"] == {"plan": "paid", "level": 4, "referrer": None} and rows[2]["note"] is None
