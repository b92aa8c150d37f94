"""Test that multi-step operators recover from losing all shuffle output and cached blocks between steps."""

from __future__ import annotations

from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.near_dedup import drop_near_duplicates
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import to_multiset
from tests.test_lost_executors import simulate_executor_loss


def test_dedup_recovers_from_executor_loss_before_every_checkpoint(spark, monkeypatch):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    docs = create_documents_df(
        spark, [text_a, text_a, f"{text_a} kalo", text_b, f"nupa {text_b}"]
    )
    checkpoint = type(docs).checkpoint

    def checkpoint_after_executor_loss(df):
        simulate_executor_loss(spark)
        return checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_after_executor_loss)
    deduplicated = drop_near_duplicates(drop_exact_duplicates(docs))
    simulate_executor_loss(spark)
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset([(0,), (3,)])
