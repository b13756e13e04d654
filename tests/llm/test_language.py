import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from offermill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_prediction,
)
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def contexts(text, order):
    data = b" " * order + text.lower().encode()
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def reference_ppm_code_length(training_texts, text, order):
    """Return the code length of ``text`` in bits, using PPM escape method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in contexts(sample, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture
def labelled(rng):
    return [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 15)
    ]


def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    spark, labelled, rng
):
    model = fit_language_model(make_documents_df(spark, labelled * 2), order=3)
    texts = [
        generate_text(rng, 30, "west"),
        "",
        "THER漢字 \x00 ing",
        "a",
        generate_text(rng, 30),
    ]
    expected = [
        [
            reference_ppm_code_length([r[1] for r in labelled if r[2] == lang], text, 3)
            for text in texts
        ]
        for lang in model.trees
    ]
    assert model.code_lengths(pa.array(texts)).T == pytest.approx(np.array(expected))
    for context in (b"the", b"zzr", b"zzz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(
            -model.trees["north"].code_lengths(ngrams)
        ).sum() == pytest.approx(1)


def test_classifies_unseen_and_edge_case_texts(spark, labelled, rng):
    invalid_rows = [(90, None, "void"), (91, "", "void"), (92, "zzz", None)]
    model = fit_language_model(make_documents_df(spark, labelled + invalid_rows))
    assert list(model.trees) == sorted(SYLLABLES)

    rows = [(1, generate_text(rng, 8, lang), lang) for lang in list(SYLLABLES) * 30] * 2
    rows += [(None, generate_text(rng, 20, "west").upper(), "west")]
    rows += [
        (2, generate_text(rng, 100_000) + generate_text(rng, 300_000, "south"), "south")
    ]
    rows += [(3, text, "und") for text in (None, "", " \n", "12 + 34 = 46")]
    results = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert len(results) == len(rows) and all(
        row.lang_pred == row.lang for row in results
    )
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1 for row in results
    )
    assert_conflicting_columns_preserved(results)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs_df = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    model = fit_language_model(docs_df)
    rescored_df = identify_languages(identify_languages(docs_df, model), model)
    assert {(row.lang_pred, row.score) for row in rescored_df.collect()} == {("a", 0.5)}
    assert filter_by_language_prediction(docs_df, model).isEmpty()


def test_filter_drops_unknown_script_and_non_alphabetic_texts_and_fills_labels(
    spark, labelled, rng
):
    model = fit_language_model(make_documents_df(spark, labelled))
    rows = [
        (1, generate_text(rng, 20, "south")),
        (2, "全部都是别的文字"),
        (3, "1234"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = filter_by_language_prediction(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.lang) for row in filtered_df.collect()] == [(1, "south")]


def test_filter_drops_unknown_language_in_known_script_by_bits_per_byte(
    spark, labelled, rng
):
    model = fit_language_model(make_documents_df(spark, labelled))
    known_rows = [
        (n, generate_text(rng, rng.randint(3, 80), lang))
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    by_language = identify_languages(
        make_documents_df(spark, known_rows), model
    ).groupBy("lang_pred")
    assert dict(by_language.avg("bits_per_byte").collect()) == pytest.approx(
        model.usual_rates, rel=0.15
    )

    german_text = "wir gehen heute in den garten und sehen die sterne " * 4
    docs_df = make_documents_df(spark, [*known_rows, (-1, german_text)])
    assert (
        filter_by_language_prediction(docs_df, model, max_rate_ratio=math.inf).count()
        == len(known_rows) + 1
    )
    assert sorted(
        row.doc_id for row in filter_by_language_prediction(docs_df, model).collect()
    ) == [*range(90)]


def test_training_data_is_capped_per_language(spark, rng):
    rows = [(n, generate_text(rng, 200)[:100], "north") for n in range(300)] + [
        (0, "eau", "west")
    ]
    model = fit_language_model(make_documents_df(spark, rows), max_training_bytes=1000)
    assert (
        250 < len(model.trees["north"].levels[-1].grams) <= 500
        and "west" in model.trees
    )


def test_predicts_undetermined_without_training_labels(spark, labelled):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "word")])
    (row,) = identify_languages(docs_df, fit_language_model(empty_df)).collect()
    assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0.0, None)
    assert identify_languages(
        empty_df, fit_language_model(make_documents_df(spark, labelled))
    ).isEmpty()
