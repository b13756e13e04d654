from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from offermill.llm.token_counts import (
    TokenRollup,
    to_change_records,
    compute_count_deltas,
)
from offermill.llm.tokenizer import Vocabulary
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns


def reference_token_counts(rows, vocabularies):
    n_docs = Counter()
    n_tokens = Counter()
    n_bytes = Counter()
    for vocabulary in vocabularies:
        encode = vocabulary.encoding().encode_ordinary
        for _, text, lang, source in rows:
            key = source, lang, vocabulary.version
            n_docs[key] += 1
            n_tokens[key] += len(encode(text or ""))
            n_bytes[key] += len((text or "").encode())
    return [(*key, n_docs[key], n_tokens[key], n_bytes[key]) for key in n_docs]


def deltas(spark, vocabularies, **rows_by_change_type):
    changes_df = to_change_records(make_documents_df(spark, []), "insert")
    for change_type, rows in rows_by_change_type.items():
        changes_df = changes_df.union(
            to_change_records(make_documents_df(spark, rows), change_type)
        )
    return compute_count_deltas(
        with_conflicting_columns(changes_df).coalesce(2), vocabularies
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, folder, vocabulary, rng):
    vocabularies = [vocabulary, Vocabulary.load("byte_bpe_multi_50k.tiktoken")]
    rows = [
        (n, generate_text(rng, 20, "west"), rng.choice(["fr", None]), "web")
        for n in range(40)
    ]
    rows += [
        (50, None, None, None),
        (None, "", "fr", None),
        (51, generate_text(rng, 100_000), "en", "web"),
    ]
    deleted = [(60, "all of this goes", "en", "feed"), rows[5]]
    updated = [(0, "a new text", "en", "books"), (1, None, "fr", "web")]

    rollup = TokenRollup(spark, folder)
    assert rollup.commit("day 1", deltas(spark, vocabularies, insert=rows + deleted))
    day2_df = deltas(
        spark,
        vocabularies,
        delete=deleted,
        update_before=rows[:2],
        update_after=updated,
    )
    assert rollup.commit("day/2*", day2_df)
    assert not TokenRollup(spark, folder).commit("day/2*", day2_df)
    assert not rollup.commit("day 1", day2_df)

    assert_rows_equal(
        rollup.totals(), reference_token_counts(updated + rows[2:], vocabularies)
    )
    assert_rows_equal(
        rollup.totals(as_of="day 1"),
        reference_token_counts(rows + deleted, vocabularies),
    )


def test_interrupted_batch_is_ignored_until_retried(spark, tmp_path, vocabulary):
    rows = [(1, "some text", "en", "web")]
    rollup = TokenRollup(spark, str(tmp_path))
    batch_df = deltas(spark, [vocabulary], insert=rows)
    # Simulate a crash just before commit: the data is written but the _SUCCESS marker is missing.
    rollup.commit("first", batch_df)
    next(tmp_path.glob("versions/*/totals/_SUCCESS")).unlink()
    assert rollup.totals().isEmpty()
    assert rollup.commit("first", batch_df)
    assert_rows_equal(rollup.totals(), reference_token_counts(rows, [vocabulary]))


def test_empty_batches_and_unknown_change_types(spark, folder, vocabulary):
    rollup = TokenRollup(spark, folder)
    docs_df = make_documents_df(spark, [(1, "text")])
    initial_dtypes = rollup.totals().dtypes
    null_change_type_df = docs_df.withColumn("change_type", lit(None).cast("string"))
    assert rollup.commit("empty", deltas(spark, [vocabulary]))
    assert rollup.commit(
        "untyped", compute_count_deltas(null_change_type_df, [vocabulary])
    )
    assert rollup.totals().isEmpty() and rollup.totals().dtypes == initial_dtypes
    with pytest.raises(PySparkException, match="unknown change type"):
        compute_count_deltas(
            to_change_records(docs_df, "upsert"), [vocabulary]
        ).collect()
    with pytest.raises(KeyError):
        rollup.totals(as_of="never")
