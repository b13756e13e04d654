from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from offermill.llm.line_dedup import remove_repeated_lines
from offermill.llm.suffix_array import suffix_array
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_line_dedup(rows, min_lines=1, min_chars=50, shared_lines=False):
    """Scan documents in order and remove duplicate line runs that meet the length thresholds."""
    doc_frequency = Counter(line for _, text in rows for line in set(text.split("\n")))
    seen_runs, seen_lines, results = set(), set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start, line in enumerate(lines):
            if (
                shared_lines
                and line.strip()
                and doc_frequency[line] > 1
                and line in seen_lines
            ):
                removed.add(start)
            seen_lines.add(line)
            for end in range(start + min_lines, len(lines) + 1):
                if len(run := "\n".join(lines[start:end])) + 1 >= min_chars:
                    removed |= set(range(start, end)) if run in seen_runs else set()
                    seen_runs.add(run)
        remaining_lines = [line for pos, line in enumerate(lines) if pos not in removed]
        results.append((doc_id, "\n".join(remaining_lines), len(removed)))
    return results


def test_suffix_array_is_sorted_with_exact_lcp_lengths(spark, rng):
    common = rng.choices("abc", k=45)
    sequences = [rng.choices("aab", k=rng.randint(1, 25)) for _ in range(15)]
    sequences += [
        common,
        common,
        common[7:],
        list("a" * 20),
        list("ab" * 9),
        [*"abXabYa"],
    ]
    sequences += [
        [*common[:pos], "d", *common[pos + 1 :]] for pos in (6, 13, 22, 27, 38)
    ]
    counts = Counter(symbol for seq in sequences for symbol in seq)
    suffixes = sorted(
        (tuple(takewhile(lambda symbol: counts[symbol] > 1, seq[pos:])), seq_id, pos)
        for seq_id, seq in enumerate(sequences)
        for pos in range(len(seq))
        if counts[seq[pos]] > 1
    )
    prev_suffixes = [(), *(suffix for suffix, _, _ in suffixes)]
    expected = [
        (
            seq_id,
            pos,
            pos + len(suffix),
            index,
            len(commonprefix([prev_suffixes[index], suffix])),
        )
        for index, (suffix, seq_id, pos) in enumerate(suffixes)
    ]
    rows = [
        (seq_id, pos, symbol)
        for seq_id, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    assert_rows_equal(
        suffix_array(table(spark, rows, "sequence long, at int, symbol string")),
        expected,
    )


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "large"), [(1, 50, True), (3, 12, False)]
)
def test_dedup_matches_sequential_reference(
    spark, rng, request, min_lines, min_chars, large
):
    if large:
        request.getfixturevalue("as_if_large")
    line_pool = [
        "",
        "Yes.",
        "Yes.",
        "Yes.",
        generate_text(rng, 3),
        generate_text(rng, 4),
        generate_text(rng, 20),
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*line_pool, generate_text(rng, 9)])
                for _ in range(rng.randint(1, 16))
            ),
        )
        for doc_id in rng.sample(range(1000), 80)
    ]
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows), min_lines=min_lines, min_chars=min_chars
    )
    expected = reference_line_dedup(rows, min_lines, min_chars)
    assert_rows_equal(result_df.select("doc_id", "text", "n_removed_lines"), expected)


def test_removes_duplicate_run_including_trailing_short_lines(spark, rng):
    line = generate_text(rng, 20)
    cases = [
        (1, f"{line}\na\nb", f"{line}\na\nb"),
        (2, f"{line}\na\n\nc\n", "\nc\n"),
        (3, f"{line}\na\n\nc\n", ""),
        (4, f"own\n{line}\na\n\nd", "own\nd"),
        (5, f"{line}\na\nb", ""),
    ]
    result_df = remove_repeated_lines(
        make_documents_df(spark, [row[:2] for row in cases])
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text in cases],
    )


@pytest.mark.parametrize(("min_lines", "large"), [(1, False), (2, True)])
def test_removes_shared_lines_regardless_of_length(
    spark, rng, request, min_lines, large
):
    if large:
        request.getfixturevalue("as_if_large")
    line = generate_text(rng, 20)
    cases = [
        (None, "Home\na\nHome\n\n \t", "Home\na\n\n \t"),
        (1, "b\nHome\n\n \t", "b\n\n \t"),
        (2, "Home", ""),
        (3, "again\nc\nagain", "again\nc\nagain"),
        (3, "again\nc\nagain", "again\nc\nagain"),
        (4, f"{line}\n\nd", f"{line}\n\nd"),
        (5, f"{line}\n\ne\nd", "e"),
        (6, f"f\n{line}", "f"),
        (7, None, None),
    ]
    docs_df = make_documents_df(spark, [row[:2] for row in cases])
    result_df = remove_repeated_lines(docs_df, min_lines=min_lines, shared_lines=True)
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text in cases],
    )


def test_removes_long_duplicate_passage_of_short_lines_as_one_run(spark):
    passage = "\n".join(map(str, range(500)))
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(1, passage), (2, f"a\n{passage}\nb")])
    )
    expected = [(1, passage, []), (2, "a\nb", [{"start": 1, "end": 501}])]
    assert_rows_equal(result_df.select("doc_id", "text", "removed_runs"), expected)


def test_handles_edge_case_rows(spark, rng):
    line = generate_text(rng, 20)
    other_line = generate_text(rng, 20)
    long_text = "\n".join(map(str, range(30_000)))
    cases = [
        (None, line, line, []),
        (1, None, None, []),
        (2, "", "", []),
        (3, f"{other_line}\nown", f"{other_line}\nown", []),
        (3, f"{other_line}\nown", f"{other_line}\nown", []),
        (4, line, "", [(0, 1)]),
        (4, f"a\n{line}\n{other_line}\nb\n{line}", "a\nb", [(1, 3), (4, 5)]),
        (5, f"{long_text}\n{line}\n", f"{long_text}\n", [(30_000, 30_001)]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in cases])
    )
    results = remove_repeated_lines(docs_df).collect()
    actual = Counter(
        (row.doc_id, row.text, *map(tuple, row.removed_runs)) for row in results
    )
    assert actual == Counter((doc_id, text, *runs) for doc_id, _, text, runs in cases)
    assert_conflicting_columns_preserved(results)


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
@pytest.mark.parametrize("shared_lines", [False, True])
def test_input_without_duplicates_is_unchanged(spark, rows, shared_lines):
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows), shared_lines=shared_lines
    )
    assert_rows_equal(result_df.select("doc_id", "text"), rows)
