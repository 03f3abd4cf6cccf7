"""Streams over topic records equal the same computation over the table at rest."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tracklake.sources.marts import ResultStore
from tracklake.sources.topics import decode


def _message(spark, offset: int, value: str, topic: str = "pm.tasks", at: str = "2024-01-01 00:00:00"):
    """One made-up topic record."""
    return spark.createDataFrame(
        [(topic, 0, offset, None, value, at)], "topic string, partition int, offset bigint, key string, value string, at string"
    ).select("topic", "partition", "offset", "key", "value", F.to_timestamp("at").alias("timestamp"))


def _forget_last_batch(root: str, name: str) -> None:
    """Take the last progress record out of a checkpoint, as if the job had stopped just before writing it."""
    commits = f"{root}/_checkpoints/{name}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_decode_is_lossless_and_strict(spark):
    values = ['{"id": 1745678901234567891}', '{"id": "52.0"}', "{'id': 1}", '{"id": 1} junk', "[1]", '{"id": 99999999999999999999}', None]
    recs = None
    for i, value in enumerate(values):
        one = _message(spark, i, value, "pm.projects" if value == "[1]" else "pm.tasks")
        recs = one if recs is None else recs.unionByName(one)
    rows, bad = decode(recs)
    assert {r["offset"]: r["id"] for r in rows.collect()} == {0: 1745678901234567891, 1: 52, 5: None}
    assert {r["offset"] for r in bad.collect()} == {2, 3, 4, 6}


def test_replaced_versions_are_deleted(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path), keep_versions=2)
    for i in range(5):
        store.replace("t", spark.range(i))
    assert len(os.listdir(f"{tmp_path}/t")) == 2 and ResultStore(spark, str(tmp_path)).read("t").count() == 4
