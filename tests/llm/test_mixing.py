import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from offermill.llm.mixing import mix_sources, solve_exponent
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SIZES = [1_000_000, 30_000, 30_000, 1000]


def weights(sizes, exponent):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def normalized_entropy(probabilities):
    return -sum(p * math.log(p) for p in probabilities) / math.log(len(probabilities))


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    size_counts, budget = Counter(SIZES), sum(SIZES)
    unconstrained = solve_exponent(size_counts, budget, 0.9, math.inf)
    assert normalized_entropy(weights(SIZES, unconstrained)) == pytest.approx(0.9)
    constrained = solve_exponent(size_counts, budget, 0.9, 4)
    assert constrained > unconstrained and weights(SIZES, constrained)[
        -1
    ] * budget == pytest.approx(4 * 1000)
    assert (
        solve_exponent(size_counts, budget, 0.1, 4)
        == solve_exponent({5: 1}, 5, 0.9, 4)
        == 1
    )


def test_samples_each_source_up_to_token_budget_in_whole_blocks(spark, rng, request):
    sources = ["hot"] * 900 + ["middle"] * 200 + [None] * 60
    rows = [
        (n, generate_text(rng, rng.randint(5, 40)), None, source)
        for n, source in enumerate(sources)
    ]
    docs_df = make_documents_df(spark, rows)
    options = {"budget_share": 0.9, "target_entropy": 0.9}
    mixed_df = mix_sources(docs_df, **options)
    sampled_rows = mixed_df.collect()
    assert "Exchange hash" not in get_physical_plan(
        mixed_df
    ) and "Python" not in get_physical_plan(mixed_df)

    token_counts = Counter()
    for _, text, _, source in rows:
        token_counts[source] += len(text.split())
    source_weights = weights(list(token_counts.values()), sampled_rows[0].exponent)
    assert normalized_entropy(source_weights) == pytest.approx(0.9)
    for source, weight in zip(token_counts, source_weights):
        source_rows = [row for row in sampled_rows if row.source == source]
        budget = round(weight * 0.9 * token_counts.total())
        assert budget <= sum(row.n_tokens for row in source_rows) < budget + 40
        assert source_rows[0].source_weight == pytest.approx(weight)
        sample_counts = Counter(row.doc_id for row in source_rows)
        epochs = budget // token_counts[source]
        assert {sample_counts[row[0]] for row in rows if row[3] == source} == {
            epochs,
            epochs + 1,
        }

    block_counts = defaultdict(Counter)
    for row in (row for row in sampled_rows if row.source is None):
        block_counts[row.epoch][row.block] += 1
    assert (
        sum(
            n < block_counts[0][block]
            for block, n in block_counts[max(block_counts)].items()
        )
        <= 1
    )

    request.getfixturevalue("as_if_large")
    rerun_df = mix_sources(docs_df.repartition(7), **options).select("doc_id", "epoch")
    assert_rows_equal(rerun_df, [(row.doc_id, row.epoch) for row in sampled_rows])


def test_mix_matches_sequential_sampling(spark, rng):
    rows = [
        (n, generate_text(rng, rng.randint(1, 30)), None, rng.choice("aaab"))
        for n in range(120)
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "place", xxhash64(lit(0), "doc_id", "text")
    )
    # Sample four full epochs of every source to recover the sampling order of its documents.
    ordered_df = mix_sources(docs_df, budget_share=4, target_entropy=0).orderBy(
        "mix_order", "place"
    )
    remaining_budget = dict.fromkeys("ab", sum(len(row[1].split()) for row in rows) / 2)
    expected = []
    for row in ordered_df.collect():
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= len(row.text.split())
            expected.append((row.doc_id, row.epoch))
    assert_rows_equal(
        mix_sources(docs_df, target_entropy=1).select("doc_id", "epoch"), expected
    )


def test_handles_edge_case_rows(spark, rng):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (4, "c"),
        (None, "d"),
    ]
    rows += [(5, generate_text(rng, 300_000)), (6, None, None, "hollow")]
    sampled_rows = mix_sources(
        with_conflicting_columns(make_documents_df(spark, rows)), budget_share=2
    ).collect()
    assert Counter(row.doc_id for row in sampled_rows) == {4: 6, None: 2, 5: 2}
    assert_conflicting_columns_preserved(sampled_rows, replaced=["block"])


def test_accepts_token_counts_from_existing_n_tokens_column(spark):
    docs_df = make_documents_df(spark, [(1, "a", None, "x"), (2, "a", None, "y")])
    with_counts_df = docs_df.withColumn(
        "n_tokens", when(col("source") == "x", 30).otherwise(10)
    )
    mixed_df = mix_sources(
        with_counts_df, budget_share=1.5, target_entropy=1, tokens=col("n_tokens")
    )
    assert_rows_equal(
        mixed_df.select("source", "n_tokens"), [("x", 30), *[("y", 10)] * 3]
    )


def test_handles_empty_input_and_rejects_budget_above_max_epochs(spark):
    assert mix_sources(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(make_documents_df(spark, []), budget_share=5, max_epochs=4)
