"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th er in ing ou ed wh sh".split(),
    "es": "ción ado ez ll ño ue as os".split(),
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id content doc row key size bucket lot position positions taken target kept score n count line lines dropped "
    "n_lines node component language host votes claim winner place text_sha256 task shard trained toxic group a.b"
).split()


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 40) for seed in range(6000))
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\r\x0b\x0c ", "en", None),
    (4, generate_text("twin", 30), "en", "b"),
    (4, generate_text("twin", 30), "en", "b"),
    (5, generate_text("twin", 30).upper() + "\n", "en", "a"),
    (6, generate_text("first", 20), "en", "b"),
    (6, generate_text("second", 25) + "\n" + generate_text("first", 20), "en", None),
    (None, generate_text("nameless", 15), "en", "a"),
    (None, None, None, None),
    (-7, "Ünï\xa0cödé 漢字 😡\0 <|endoftext|>  it's\n\n", "en", "é"),
    (8, LONG_TEXT, "en", "b"),
    (9, generate_text(17, 40), "en", "b"),
]


def make_documents(spark, rows):
    """Create a DataFrame from tuples of `doc_id`, `text` and optionally `lang` and `source`."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Call `make_documents` and add a column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return make_documents(spark, rows).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text):
    return (text or "").encode().split()


def has_same_rows(df, expected):
    """Return whether `df` contains exactly the `expected` tuples, in any order."""
    return sorted(map(repr, map(tuple, df.collect()))) == sorted(
        map(repr, map(tuple, expected))
    )
