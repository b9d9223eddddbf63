"""Plan shape: JVM-only evaluation, one JSON parse per message, map-side top-k, pruned scans."""

from __future__ import annotations

import os

import pytest

from ledgerflow.plans import stored, topic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [stored.decode_transfers, stored.token_balances, stored.top_senders, topic.parse_messages,
     topic.end_to_end_transfers, topic.message_quality_report],
)
def test_no_python_evaluation(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_one_json_parse_per_message(spark, folder):
    optimized = topic.parse_messages(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1  # the whole message, topics included


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    text = plan_text(stored.top_senders(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan_text(stored.decode_transfers(spark, folder))
    assert "ReadSchema: struct<id:bigint,topics:string,raw_data:string>" in text
