"""Sized documents hold every row once, and a delivery goes on where it stopped."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from tablegraph.sinks.delivery import ARROW_ROWS, AT_ONCE, Delivery


def test_a_task_holds_few_documents_at_once(spark, tmp_path):
    docs = spark.range(500).selectExpr("1 AS phase", "'vertex' AS kind", "repeat(string(id), 2000) AS json")
    delivery, usual = Delivery.create(docs, str(tmp_path / "delivery")), spark.conf.get(ARROW_ROWS)
    held = []
    for path in (tmp_path / "delivery" / "documents").glob("*.parquet"):
        stored = pq.ParquetFile(path).metadata
        held += [stored.row_group(k).num_rows for k in range(stored.num_row_groups)]
    assert sum(held) == 500 and max(held) <= AT_ONCE
    delivery.run("http://endpoint.invalid", send=lambda *request: (200, "{}"))
    assert delivery.acknowledged().count() == 500 and spark.conf.get(ARROW_ROWS) == usual
