"""Test source mixing against a reference implementation of budget allocation."""

import random
from collections import Counter

import pytest

from tamiz.llm.mixing import draw_mix, plan_mix
from tamiz.scratch import materialize
from tests.compare import records, sorted_tuples
from tests.llm.corpus import (
    make_document,
    make_df,
    edge_case_documents,
    make_text,
    split_words,
)

rng = random.Random(4)
SOURCES = rng.choices(
    ["Z", "a", "b", "é", "～", "🙂", None], [2, 30, 10, 3, 10, 10, 10], k=200
)
DOCS = [
    make_document(n, make_text(n, rng.randint(1, 900)), source)
    for n, source in enumerate(SOURCES)
]
DOCS += edge_case_documents()
SIZES = Counter(doc["source"] for doc in DOCS for _ in split_words(doc["text"]))


def allocate_budget(weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 2 * SIZES[source]
            for source in uncapped
            if targets[source] > 2 * SIZES[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


@pytest.fixture(scope="module")
def plan(spark):
    return materialize(plan_mix(make_df(spark, DOCS), (5, 2, 1), budget_share=1.5))


def test_allocates_exact_budget_per_source(plan):
    sorted_sources = [*sorted(SIZES.keys() - {None}), None]
    targets = allocate_budget(
        dict(zip(sorted_sources, (5, 2, 1) * 3)), 1.5 * SIZES.total()
    )
    assert (
        1
        < sum(targets[source] == 2 * size for source, size in SIZES.items())
        < len(SIZES)
    )

    planned_words = Counter()
    rows = sorted_tuples(
        plan.select("source", "text", "size", "source_size", "target", "taken")
    )
    assert len(rows) == len(DOCS)
    for source, text, size, source_size, target, n_words in rows:
        assert (size, source_size) == (len(split_words(text)), SIZES[source])
        assert target == pytest.approx(targets[source]) and 0 <= n_words <= 2 * size
        planned_words[source] += n_words
    assert planned_words == {
        source: round(target) for source, target in targets.items()
    }


def test_sampled_word_counts_match_plan(plan):
    sampled_words = Counter()
    planned_words = Counter()
    texts = [doc["text"] for doc in DOCS if doc["text"]]
    for row in records(draw_mix(plan)):
        sampled_words[row["doc_id"]] += len(split_words(row["text"]))
        assert row["epoch"] in (0, 1) and any(
            text.startswith(row["text"]) for text in texts
        )
    for doc_id, n_words in sorted_tuples(plan.select("doc_id", "taken")):
        planned_words[doc_id] += n_words
    assert sampled_words == planned_words


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan, as_if_huge):
    rerun_plan = plan_mix(make_df(spark, DOCS[::-1]), (5, 2, 1), budget_share=1.5)
    assert sorted_tuples(rerun_plan.select("doc_id", "taken")) == sorted_tuples(
        plan.select("doc_id", "taken")
    )


def test_named_weights_with_excess_budget_are_capped_at_max_epochs(spark):
    plan = plan_mix(
        make_df(spark, DOCS), {"a": 1, None: 3}, budget_share=10, max_epochs=3
    )
    planned_words = Counter(dict(sorted_tuples(plan.groupBy("source").sum("taken"))))
    assert planned_words == Counter({"a": 3 * SIZES["a"], None: 3 * SIZES[None]})
