"""Small test tables that cover edge cases. All texts, links and scores are synthetic."""

from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.sources.tables import SCHEMAS

TEXTS = [
    None,
    "",
    "   \t\n",
    "NA",
    "HOLA,mundo ¿Qué ab2",
    "#tag @user it's",
    "xHTTPs://a.example/c fin http www. www.x.example z",
    "a\x1cb\xa0c d​e\x85f",
    "ábc def 😡 gatos😡",
    "ΟΔΟΣ İZ Straße 漢字",
    "el gatos la casas Gatos perros",
    "de la el",
    "eran " * 130 + "final",
    'cita "doble"; barra \\ y\r\nsalto',
]
STOPWORDS = [
    ("el",),
    ("la",),
    ("de",),
    ("el",),
    (None,),
    ("",),
    ("DEF",),
    ("fin ",),
    ("perros",),
]
LEMMAS = [
    ("gatos", "gato"),
    ("gatos", "gatito"),
    ("gatos", "gata"),
    ("gatos", None),
    ("casas", "el"),
    ("eran", "gatos"),
    ("perros", "perro"),
    ("TAG", "etiqueta"),
    ("user", None),
    (None, "nada"),
]


def _make_tweets():
    splits = ["train", "dev", "train", "test", None, "train", "Train"]
    labels = [0, 1, 0, None, 1]
    mixed = [
        (3 * i - 20, 1, splits[i % 7], 7, TEXTS[i % 13], labels[i % 5], None, 0)
        for i in range(60)
    ]
    one_row = [(1000, 2, "train", 8, TEXTS[-1], 1, 0, 0)]
    one_class_without_tokens = [
        (1010 + i, 3, "train" if i else "test", 9, "de la", 1, 0, 0) for i in range(7)
    ]
    no_training_rows = [
        (1020, 4, "test", 9, "gatos", 0, 0, 0),
        (1021, 4, "train", 9, "gatos", None, 0, 0),
    ]
    return mixed + one_row + one_class_without_tokens + no_training_rows


def _make_comments():
    grades = ["2", " 2", "02", "2.0", "10", "1e1", "-0", "0", ".5", "+3.", None]
    categories = ["b", "a", "A", "á", "", "a ", None, "7"]
    return [(i, TEXTS[i % 14], grades[i % 11], categories[i % 8]) for i in range(20)]


def _make_scores():
    rows = [
        (1, 1, 1, 0, [1.0, 1.0]),
        (1, 1, 2, 1, [-900.0, 900.0]),
        (1, 1, 2, 0, [-900.0, 900.0]),
        (1, 1, 3, 1, [0.2, 0.0]),
        (1, 2, 4, 0, [3.0, 0.0]),
        (1, 9, 5, 1, [0.0, 0.1]),
        (1, 1, 6, None, None),
        (1, 1, 7, 2, [0.0, 0.0]),
        (1, 1, 8, -1, [0.0]),
        (1, 1, 9, 0, []),
        (1, 1, 9, 0, None),
        (1, 1, 10, 0, [nan, 0.0]),
        (1, 1, 11, 0, [0.0, -inf]),
        (1, 1, 12, 0, [None, 0.0]),
        (2, 1, 1, 0, [0.0, 0.3]),
        (2, 1, 2, 1, [0.0, 0.6]),
        (2, 1, 3, 1, [0.0, 0.7]),
        (2, 2, 1, 1, [5.0, 0.0]),
        (3, 1, 1, 2, [0.0, 1.0, 1.0]),
        (3, 1, 2, 0, [2.0, 1.0, 1.0]),
        (3, 2, 3, 1, [0.0, 4.0, 1.0]),
        (99, 1, 1, 0, [0.0, 1.0]),
    ]
    rows_with_ids = [(score_id, *row) for score_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::3] + rows_with_ids[:1]


TABLES = {
    "tweets": _make_tweets(),
    "forum_comments": _make_comments(),
    "stopwords": STOPWORDS,
    "lemmas": LEMMAS,
    "documents": list(enumerate(TEXTS)),
    "labels": [(0, 1), (4, 0), (6, 1), (8, None), (12, 0), (500, 1)],
    "eval_logits": _make_scores(),
    "cv_runs": [
        (1, "one", 3, 2, None, False, None, None, 2, ["calm"]),
        (2, "one", 2, 2, True, True, True, 1.5, None, None),
        (3, "two", 2, 3, False, True, True, 2.0, 1, ["x", None, "z, or else"]),
        (4, "one", 2, 2, False, False, False, 1.0, 32, []),
    ],
}


def write_table(folder, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet")


def write_edge_case_tables(folder):
    for name, rows in TABLES.items():
        write_table(folder, name, rows)
    return str(folder)
