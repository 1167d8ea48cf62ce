"""Physical plans of the core jobs: pushed filters, pruned scans, no slow paths."""

from __future__ import annotations

import contextlib
import io

import pytest

from tablegraph.plans import analytics, commerce, graph_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    text = plan_text(analytics.category_spend_summary(spark, sf_tiny))
    assert "ReadSchema: struct<product_id:string,category:string>" in text
    assert "ReadSchema: struct<user_id:string>" in text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(product_id)]" in text


def test_dedup_limits_before_the_shuffle(spark, sf_tiny):
    text = plan_text(graph_jobs.transaction_edges(spark, sf_tiny))
    assert text.count("WindowGroupLimit") >= 2  # a partial top-1 runs before the exchange


@pytest.mark.parametrize("job", [analytics.user_spend_summary, analytics.top_products_by_buyers, analytics.repeat_buyers_per_product])
def test_tasks_follow_the_number_of_purchases(spark, sf_tiny, monkeypatch, job):
    monkeypatch.setattr(commerce, "PURCHASES_PER_TASK", 100)
    purchases = spark.read.parquet(f"{sf_tiny}/purchases.parquet").count()
    text = plan_text(job(spark, sf_tiny))
    assert any(f", {1 + purchases // 100}), REPARTITION_BY_NUM" in line for line in text.splitlines())
