import random
import re
from functools import reduce

import numpy as np
import pytest

from offermill.llm.licence_model import _sample_background_lines, fit_licence_model
from offermill.llm.licences import scan_licences
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# None of these texts appears in the training notices.
HELD_OUT_LICENCE_TEXTS = {
    "Copyright 2021. Licensed under the Apache License,\nVersion 2.0 (the License)": "apache",
    "# The code in this folder is released under the MIT licence": "mit",
    "This project is distributed under the BSD 3-Clause License, see the file.": "bsd",
    "THE TOOL IS AVAILABLE UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2 OR LATER": "gpl",
    "Our library is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
    "The server is released under the GNU Affero General Public License.": "agpl",
    "// SPDX-License-Identifier: MPL-2.0": "mpl",
    "Text is available under CC BY-SA 4.0; further terms may apply.": "cc-by-sa",
    "Photo by a reader, licensed under CC BY-NC 4.0.": "cc-by-nc",
    "These data are licensed under CC BY 4.0.": "cc-by",
    "© 2020 Example Ltd. All Rights Reserved": "proprietary",
    "She renewed her fishing license and released the trout under the bridge.": "unknown",
    "The Apache helicopter, version 2, was shown to the general public.": "unknown",
    "Licensed under the Example Community License, Version 2.0.": "unknown",
    "Human rights are not reserved for some; all have them.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, f"The {generate_text(rng, 9)} Under all of {generate_text(rng, 9)}")
        for n in range(200)
    ]
    rows += [(n, "Released under the MIT License.") for n in range(100)] + [
        (1, None),
        (2, ""),
    ]
    return fit_licence_model(with_conflicting_columns(make_documents_df(spark, rows)))


def test_classifies_held_out_notices_and_rejects_hard_negatives(spark, model, rng):
    rows = [
        (
            0,
            f"{generate_text(rng, 40, 'west')}\n{n}\n\n{generate_text(rng, 40)}",
            None,
            n,
        )
        for n in HELD_OUT_LICENCE_TEXTS
    ]
    results = scan_licences(make_documents_df(spark, rows), model).collect()
    assert {row.source: row.licence for row in results} == HELD_OUT_LICENCE_TEXTS
    for row in (row for row in results if row.licence != "unknown"):
        (notice,) = row.notices
        assert row.text[notice.start : notice.end].strip() == row.source
        assert 0.5 <= row.licence_probability == notice.probability <= 1


def test_primary_licence_ignores_citations_negations_and_copyright_boilerplate(
    spark, model
):
    expected = {
        "Copyright (c) The Authors.\nAll rights reserved.\n\nRedistribution and use in source and "
        "binary forms, with or without\nmodification, are permitted provided that the following "
        "conditions\nare met:": "bsd",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nCopyright (C) ____. All Rights Reserved.": "mpl",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nA modified version may be "
        "distributed under the GNU GPL.": "lgpl",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nMost programs are released "
        "under the GNU General Public License.": "lgpl",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": "public-domain",
        "Name: tool\nLicense: MIT": "mit",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this '
        "file except in compliance with the License.": "apache",
        "This work is not licensed under the MIT License.": "unknown",
        "The data are not distributed under the Apache License 2.0": "unknown",
        "Released under the MIT License.\nReleased under the BSD License.": "mit",
        "Released under the BSD License.\nReleased under the MIT License.": "bsd",
    }
    results = scan_licences(
        make_documents_df(spark, [(0, text) for text in expected]), model
    ).collect()
    assert {row.text: row.licence for row in results} == expected


def test_probabilities_match_sequential_ngram_scoring(spark, model):
    word_ids = {
        word: n for n, word in enumerate(model.features._words.to_pylist(), start=1)
    }
    weights = dict(zip(model.features._keys.tolist(), model.weights))
    for row in scan_licences(
        make_documents_df(spark, [(0, text) for text in HELD_OUT_LICENCE_TEXTS]), model
    ).collect():
        words = re.findall(
            r"[a-z0-9©]+", row.text.lower().replace("licence", "license")
        )
        ngrams = {
            tuple(words[pos : pos + n]) for pos in range(len(words)) for n in (1, 2, 3)
        }
        known_ngrams = (ngram for ngram in ngrams if word_ids.keys() >= set(ngram))
        keys = [
            reduce(lambda key, w: key * (len(word_ids) + 1) + word_ids[w], g, 0)
            for g in known_ngrams
        ]
        exp_logits = np.exp(model.intercepts + sum(weights.get(key, 0) for key in keys))
        family = model.families[exp_logits.argmax()]
        probability = exp_logits.max() / exp_logits.sum()
        is_notice = bool(family != "unknown" and probability >= 0.5)
        expected = [(family, pytest.approx(probability, rel=1e-4))] * is_notice
        assert [
            (notice.family, notice.probability) for notice in row.notices
        ] == expected


def test_probabilities_are_calibrated_on_held_out_notices(model):
    assert 0 < model.calibration_error < 0.1


def test_background_sample_keeps_whole_lines_within_byte_limit(spark):
    lines = [letter * 3000 for letter in "abcde"]
    docs_df = make_documents_df(spark, enumerate([*lines, "z" * 20_000]))
    sampled_lines = _sample_background_lines(
        docs_df, limit=10, max_bytes=10_000, seed=0
    )
    assert len(sampled_lines) == 3 and set(sampled_lines) < set(lines)


def test_prediction_without_template_match_leaves_licence_unknown(spark, model):
    docs_df = make_documents_df(spark, [(1, "Shared beneath the MIT License.")])
    (row,) = scan_licences(docs_df, model, min_template_match=0.9).collect()
    assert (row.licence, row.licence_probability) == ("unknown", None)
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("mit", False)
    ]


def test_handles_edge_case_rows(spark, model, rng):
    notice = "All rights reserved."
    rows = [(1, text, "unknown") for text in (None, "", "\n\n", "...", "漢字")]
    rows += [(None, notice, "proprietary")] * 2 + [
        (2, f"{notice}\r\n{notice}\n", "proprietary")
    ]
    rows += [(3, f"{generate_text(rng, 400_000)} {notice}", "proprietary")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    results = scan_licences(scan_licences(docs_df, model), model).collect()
    assert len(results) == len(rows) and all(row.licence == row.lang for row in results)
    assert_conflicting_columns_preserved(results)


def test_fits_custom_notices_without_a_corpus(spark):
    empty_df = make_documents_df(spark, [])
    custom_model = fit_licence_model(
        empty_df, {"house": ["For use within Example Ltd only."]}
    )
    assert scan_licences(empty_df, custom_model).isEmpty()
    docs_df = make_documents_df(spark, [(1, "Draft, for use within Example Ltd only")])
    assert scan_licences(docs_df, custom_model).first().licence == "house"
