"""Small corpora in synthetic languages, and edge-case inputs that every operator must handle."""

import random

from pyspark.sql.functions import lit

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "th er an ing ed ou wh st".split(),
    "south": "ción os ll rr ado ue ña mi".split(),
    "west": "eau ou é ment ç aux oi è".split(),
}

# Names that collide with the operators' intermediate columns, plus some that need careful quoting.
CONFLICTING_COLUMNS = (
    "row key id count size block draw at symbol sequence shingle group rank weight verdict "
    "runs line _salt _block a.b"
).split()


def generate_words(rng: random.Random, n_words: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join(generate_words(rng, n_words, lang)) + "."


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; the last two are optional."""
    return table(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(rows, replaced=()):
    assert all(
        (row[name] == "extra") != (name in replaced)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
