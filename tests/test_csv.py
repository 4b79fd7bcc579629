"""Tests for CSV loading. The invalid and malformed files are synthetic test data."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tamiz.jobs.ingest import RECORD_KEY, Dataset, build_balanced_texts
from tamiz.jobs.uploads import CurrentUploads
from tamiz.operators.cleaning import Cleaner
from tamiz.plans import loading
from tamiz.sources.csv_files import (
    MISSING_MARKERS,
    filter_records,
    get_rejected_files,
    scan_files,
)
from tamiz.sources.csv_folder import CsvFolder
from tamiz.sources.stored_table import StoredTable
from tamiz.sources.tables import SCHEMAS
from tests import by_hand
from tests.awkward_tables import write_table
from tests.compare import assert_rows_equal, rows_of, table

FILES = [
    None,
    b"",
    b"\xef\xbb\xbf\r\n\n",
    b"text;hs",
    b"id;text\n1;hola\n",
    b'"text;hs\n',
    b'text;hs\n"open;1\nnext;0\n',
    b'text;hs\n"almost"";1',
    b"text;hs\na;1;surplus\n",
    b"text;hs\na;1;\n",
    b"id,text,HS\n1,hola,10\n2,,2\n3\n",
    b"\n\r\ntext\tlabel\r\ra\tb\r",
    "text|y\nmañana|odio \n".encode("latin-1"),
    b"\xef\xbb\xbftext;hs\nma\xf1ana;1\n",
    b"\xef\xbb\xbfid;text;hs\n1;ma\xf1ana;1\n",
    '﻿" Tweet ";text;ETIQUETA\xa0;hs\n﻿primero;segundo;1;0\n'.encode(),
    b'text;hs\n"a ""q"" b; c";1\n"x"y"z;"NA"\nq"q;\\\n"";""\n \n"l1\r\n\r\nl2";+1\n',
    b'text;hs\n"' + b'long ""field"" \n' * 20_000 + b'";1\n',
    b"\r\n" * 40_000 + b"text;hs\na;1\nb;0\n",
    b"\n" * 100 + b'"text;hs\n',
    b'\xef\xbb\xbf"' + b"a long name\n" * 6000 + b'",text,hs\n1,a,1\n',
]
FRAGMENTS = [
    "a",
    "ñ",
    " ",
    "NA",
    "1",
    "\\",
    "\n",
    "\r",
    "\r\n",
    '"',
    '""',
    '"x\ny"',
    ";",
    ",",
    "\t",
    "|",
    "\0",
    "😡",
]


def generate_malformed_files(count):
    rng = random.Random(7)
    for _ in range(count):
        column_names = rng.sample(
            ["id", "text", '"HS"', " y", "Tweet", '"a;b"'], rng.randint(3, 6)
        )
        content = (
            rng.choice(";,\t|").join(column_names)
            + "\n"
            + "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 120)))
        )
        yield content.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "ignore")


@pytest.fixture(scope="module", params=["standard", "garbled"])
def uploads_dir(request, spark, data_dir, tmp_path_factory):
    if request.param == "standard":
        return data_dir
    folder = tmp_path_factory.mktemp("uploads")
    contents = enumerate([*FILES, *generate_malformed_files(400)])
    write_table(
        folder,
        "upload_files",
        [(file_id, "a.csv", datetime(2025, 1, 1), raw) for file_id, raw in contents],
    )
    return str(folder)


def test_headers(spark, uploads_dir):
    files = table(uploads_dir, "upload_files")
    expected = [
        {"file_id": file["file_id"], **by_hand.parse_file(file["raw_bytes"])[0]}
        for file in files
    ]
    assert_rows_equal(rows_of(loading.csv_headers(spark, uploads_dir)), expected)


def test_records(spark, uploads_dir):
    expected = by_hand.parse_raw_records(table(uploads_dir, "upload_files"))
    assert_rows_equal(rows_of(loading.csv_records(spark, uploads_dir)), expected)


def test_labels_are_encoded_per_upload(spark, uploads_dir):
    expected = [
        record
        for file in table(uploads_dir, "upload_files")
        for record in by_hand.parse_encoded_records([file])
    ]
    assert_rows_equal(rows_of(loading.load_labelled_csv(spark, uploads_dir)), expected)


def test_label_dictionaries(spark, uploads_dir):
    expected = []
    for file in table(uploads_dir, "upload_files"):
        labels = [record["raw_label"] for record in by_hand.parse_raw_records([file])]
        label_codes = by_hand.codes(labels)
        class_sizes = Counter(map(label_codes.get, labels))
        for target, size in class_sizes.items():
            spellings = sorted(
                label
                for label in label_codes
                if label_codes[label] == target and label is not None
            )
            class_stats = {
                "target": target,
                "spellings": spellings,
                "n_records": size,
                "num_classes": len(class_sizes),
            }
            expected.append({"file_id": file["file_id"], **class_stats})
    assert_rows_equal(rows_of(loading.label_dictionaries(spark, uploads_dir)), expected)


def test_validation_reports_counts_and_rejection_reasons(spark, uploads_dir, tmp_path):
    expected = []
    for file in table(uploads_dir, "upload_files"):
        _, status, pairs = by_hand.parse_file(file["raw_bytes"])
        counts = {
            "n_records": len(pairs),
            "n_missing_text": sum(text is None for text, _ in pairs),
            "n_missing_label": sum(label is None for _, label in pairs),
            "num_classes": len(
                {record["target"] for record in by_hand.parse_encoded_records([file])}
            ),
        }
        counts = counts if status == "ok" else dict.fromkeys(counts)
        expected.append({"file_id": file["file_id"], "status": status, **counts})
    assert_rows_equal(
        rows_of(loading.csv_file_validation(spark, uploads_dir, str(tmp_path))),
        expected,
    )
    rejected = rows_of(StoredTable(spark, f"{tmp_path}/rejected_files").read())
    assert {row["file_id"] for row in rejected} == {
        row["file_id"] for row in expected if row["status"] != "ok"
    }
    assert all(row["reason"] for row in rejected)


def test_missing_column_error_lists_found_and_expected_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,Cuerpo,hs\n1,hola,0\n")
    with pytest.raises(
        ValueError,
        match=r"one.csv: Found columns \[id, cuerpo, hs\].*mensaje.*etiqueta",
    ):
        Dataset(CsvFolder(spark, f"{tmp_path}/one.csv").scan()).accept(
            f"{tmp_path}/out"
        )


@pytest.mark.parametrize("block_bytes", [41, 1 << 20])
def test_block_scan_matches_whole_file_scan(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr("tamiz.sources.csv_folder.MAX_TASKS", 8)
    folder = tmp_path / "some files"
    (folder / "año 1%").mkdir(parents=True)
    files = [
        (index, f"año 1%/{index}.csv", raw)
        for index, raw in enumerate([*FILES[1:], *generate_malformed_files(300)])
    ]
    for _, name, raw in files:
        (folder / name).write_bytes(raw)
    file_id = F.regexp_extract("file_name", r"(\d+)\.csv", 1).cast("bigint")
    block_scan_df = CsvFolder(spark, str(folder), file_id, block_bytes).scan(["id"])
    whole_file_df = scan_files(
        spark.createDataFrame(
            files, "file_id bigint, file_name string, raw_bytes binary"
        ),
        ["id"],
    )
    assert_rows_equal(rows_of(block_scan_df), rows_of(whole_file_df))
    assert (
        filter_records(whole_file_df).count() > 500
        and get_rejected_files(whole_file_df).count() > 20
    )


def test_scan_skips_only_known_marker_files(spark, tmp_path):
    data_files = ["_b.csv", ".c.csv", "_old/d.csv"]
    for name in [*data_files, "_SUCCESS", ".a.csv.crc", "_temporary/0/e.csv"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("text;hs\nhola;0\n")
    records = filter_records(CsvFolder(spark, str(tmp_path)).scan()).collect()
    assert sorted(row.file_name for row in records) == sorted(data_files)
    assert filter_records(CsvFolder(spark, f"{tmp_path}/_b.csv").scan()).count() == 1
    with pytest.raises(FileNotFoundError):
        CsvFolder(spark, f"{tmp_path}/absent").scan()


def test_round_trip_preserves_text_and_overwrites_previous_export(
    spark, data_dir, tmp_path
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "#", "﻿"], k=rng.randint(0, 5)))
        for _ in range(3000)
    ]
    tweets = [
        (i, 1, None, i, text, [5, None, 9][i % 3], None, 1)
        for i, text in enumerate(texts)
    ]
    write_table(tmp_path, "tweets", tweets)
    for folder in (data_dir, str(tmp_path)):
        tweets = table(folder, "tweets")
        label_order = [None, *sorted({row["hs"] for row in tweets} - {None})]
        expected = [
            {
                "row_id": row["row_id"],
                "text": (
                    "nan" if (row["text"] or "") in MISSING_MARKERS else row["text"]
                ),
                "target": label_order.index(row["hs"]) - 1,
            }
            for row in tweets
        ]
        assert_rows_equal(
            rows_of(loading.csv_round_trip(spark, folder, f"{tmp_path}/export")),
            expected,
        )


def test_dataset_files_share_label_codes_and_store_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    files = {
        "a": "text;hs\nuno;0\ndos; 1\n",
        "b": "y,tweet\n1.0,tres\n,\n",
        "c": "text;hs\nx;7;8",
    }
    for name, content in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content)
    for _ in range(2):
        stored_df = Dataset(CsvFolder(spark, f"{tmp_path}/in").scan()).store(
            f"{tmp_path}/out"
        )
    actual = sorted((row.text, row.target) for row in stored_df.collect())
    assert actual == [("dos", 1), ("nan", -1), ("tres", 1), ("uno", 0)]
    classes = StoredTable(spark, f"{tmp_path}/out/classes").read().collect()
    assert {row.target: row.spellings for row in classes} == {
        -1: [],
        0: ["0"],
        1: [" 1", "1.0"],
    }
    assert [
        row.file_name
        for row in StoredTable(spark, f"{tmp_path}/out/rejected_files").read().collect()
    ] == ["c.csv"]


def test_load_clean_and_balance_small_file(spark, tmp_path):
    (tmp_path / "tiny.csv").write_text(
        "id;text;HS\n1;Buenos días;0\n2;frase fea;1\n3;otra línea;0\n"
    )
    records_df = Dataset(CsvFolder(spark, f"{tmp_path}/tiny.csv").scan()).records()
    balanced = build_balanced_texts(
        records_df, RECORD_KEY, Cleaner.for_language(spark), seed=42
    ).collect()
    assert sorted(row.position for row in balanced) == [1, 2, 3, 4]
    assert [row.text for row in balanced if row.target == 1] == ["frase fea"] * 2
    assert {row.text for row in balanced if row.target == 0} <= {"buenos días", "línea"}


@pytest.mark.parametrize("order", [(0, 1, 1, 0), (1, 0)])
def test_merge_keeps_latest_valid_upload_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr("tamiz.sources.stored_table.MIN_CHANGES_TO_COMPACT", 3)
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    old = b"text;hs\nold;1\nolder;0\n"
    new = b"text;hs\nnew;odio\n"
    batches = [
        [
            (9, "shrinks", early, old),
            (2, "tie", late, old),
            (3, "breaks", early, new),
            (4, "empties", early, old),
        ],
        [
            (5, "shrinks", late, new),
            (6, "tie", late, new),
            (7, "breaks", late, b"x"),
            (8, "empties", late, b"text;y"),
        ],
    ]
    uploads = CurrentUploads(spark, str(tmp_path))
    for index in order:
        uploads.merge(spark.createDataFrame(batches[index], SCHEMAS["upload_files"]))
    expected = [
        ("breaks", 1, 3, "new", 0),
        ("shrinks", 1, 5, "new", 0),
        ("tie", 1, 6, "new", 0),
    ]
    assert sorted(map(tuple, uploads.records().collect())) == expected
    assert [row.file_id for row in uploads.rejected().collect()] == [7]
