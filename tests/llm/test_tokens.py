"""Tests for tokenization, sequence packing and the token store."""

import json
import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tamiz.llm import queries
from tamiz.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from tamiz.llm.token_store import StorageLayout, TokenStore
from tamiz.llm.tokenizing import Encoder, FragmentEncoder, supports_fragment_encoding
from tamiz.session import clone_session
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    has_same_rows,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,'1<|>éß漢😡\0",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "t",
    "<|endoftext|>",
]


def read_tokenizer_file(name=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def encoders():
    return Encoder(read_tokenizer_file()), FragmentEncoder(read_tokenizer_file())


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    np.testing.assert_equal(*(encoder.encode(pa.array(texts)) for encoder in encoders))


def test_fragment_cache_is_cleared_when_full(encoders, monkeypatch):
    monkeypatch.setattr("tamiz.llm.tokenizing.MAX_REMEMBERED_BYTES", 100)
    for seed in range(3):
        np.testing.assert_equal(
            *(
                encoder.encode(pa.array([generate_text(seed, 50)]))
                for encoder in encoders
            )
        )
        assert len(encoders[1].fragments) <= 50


def test_detects_fragment_encoding_support():
    assert supports_fragment_encoding(json.loads(read_tokenizer_file()))
    assert not supports_fragment_encoding(
        json.loads(read_tokenizer_file("word_bpe_49k.json"))
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_segment_tree_best_fit_matches_brute_force(case):
    window, lengths = case
    bin_loads = []
    expected_offsets = [0] * len(lengths)
    for chunk_index, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        expected_offsets[chunk_index] = max(
            (load for load in bin_loads if load + length <= window), default=0
        )
        if expected_offsets[chunk_index]:
            bin_loads.remove(expected_offsets[chunk_index])
        bin_loads.append(expected_offsets[chunk_index] + length)
    sequence_ids, offsets = best_fit_decreasing(np.array(lengths, int), window)
    assert offsets.tolist() == expected_offsets and sorted(
        np.bincount(sequence_ids, lengths)
    ) == sorted(bin_loads)


def group_pieces(chunks, group_col, offset_col):
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        groups[chunk[group_col]].append(chunk)
    for group in groups.values():
        assert [chunk[offset_col] for chunk in group] == [
            0,
            *accumulate(chunk["length"] for chunk in group[:-1]),
        ]
    return groups


def concat_token_ids(chunks):
    return np.frombuffer(b"".join(chunk["ids"] for chunk in chunks), "<u4").tolist()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_packing_round_trips_every_row(spark, tokenizer, ids_of, rows):
    packed_df = pack_documents(
        make_edge_case_documents(spark, rows), tokenizer, window=100, pool_size=3
    )
    chunks = rows_of(packed_df)
    doc_groups = group_pieces(chunks, "position", "start").values()
    assert sorted(
        (concat_token_ids(group), str(group[0]["doc_id"])) for group in doc_groups
    ) == sorted((ids_of(row[1]), str(row[0])) for row in rows)
    assert all(chunk["length"] == 100 for group in doc_groups for chunk in group[:-1])
    assert all(
        group[0]["doc_tokens"] == len(concat_token_ids(group)) for group in doc_groups
    )

    expected = {
        sequence_id: concat_token_ids(group)
        for sequence_id, group in group_pieces(chunks, "sequence_id", "offset").items()
    }
    actual = {
        row["sequence_id"]: concat_token_ids([row])
        for row in rows_of(build_padded_sequences(packed_df, 100, pad_id=7))
    }
    assert actual == {
        sequence_id: ids + [7] * (100 - len(ids))
        for sequence_id, ids in expected.items()
    }


def test_packs_corpus_with_low_padding_and_no_shuffle(spark, data_dir, corpus, ids_of):
    packed_df = queries.packed_pieces(spark, data_dir)
    chunks = rows_of(packed_df)
    ids_by_doc = {row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in corpus}
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
    assert max(chunk["offset"] + chunk["length"] for chunk in chunks) <= 1024
    assert sum(chunk["length"] for chunk in chunks) == sum(
        map(len, ids_by_doc.values())
    )
    assert sum(map(len, ids_by_doc.values())) > 0.97 * 1024 * len(
        group_pieces(chunks, "sequence_id", "offset")
    )
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_token_store_round_trips_rows_in_order(
    spark, tokenizer, ids_of, tmp_path, rows
):
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    store = TokenStore(no_coalesce_session, str(tmp_path)).write(
        make_edge_case_documents(no_coalesce_session, rows), tokenizer
    )
    stored_rows = rows_of(store.read().orderBy("start"))
    assert sorted((row["ids"], str(row["doc_id"])) for row in stored_rows) == sorted(
        (ids_of(row[1]), str(row[0])) for row in rows
    )
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(row["n_tokens"] for row in stored_rows),
    ][:-1]
    overlapping_rows = [
        row
        for row in stored_rows
        if row["start"] < 150 and row["start"] + row["n_tokens"] > 30
    ]
    assert rows_of(store.read_range(30, 150).orderBy("start")) == overlapping_rows
    with pytest.raises(FileExistsError):
        store.write(make_edge_case_documents(no_coalesce_session, rows), tokenizer)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_storage_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tokenizer, ids_of, tmp_path, capsys, encoding, stored_as
):
    docs_df = make_documents(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(200)]
    )
    store = TokenStore(spark, str(tmp_path)).write(
        docs_df, tokenizer, StorageLayout(encoding, 5000, page_bytes=512)
    )
    (metadata,) = (pq.read_metadata(path) for path in (tmp_path / "tokens").iterdir())
    *column_chunks, _ = (
        metadata.row_group(i).column(4) for i in range(metadata.num_row_groups)
    )
    assert column_chunks and all(
        5000 <= chunk.num_values < 5200 for chunk in column_chunks
    )
    assert all(
        stored_as in chunk.encodings
        and chunk.has_offset_index
        and chunk.has_column_index
        for chunk in column_chunks
    )

    assert has_same_rows(
        store.read().filter("doc_id = 137").select("ids"),
        [(ids_of(generate_text(137, 50)),)],
    )
    store.read().filter("doc_id = 137").select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,137)" in plan and "ids:" not in plan


def test_write_task_retry_does_not_duplicate_rows(spark, tokenizer, tmp_path):
    class FlakyTokenizer:
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and "last" in texts.to_pylist():
                raise RuntimeError("lost on purpose")
            return tokenizer.encode(texts)

    single_row_batch_session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    docs_df = make_documents(
        single_row_batch_session, enumerate(["first", "second", "last"])
    )
    store = TokenStore(single_row_batch_session, str(tmp_path)).write(
        docs_df, FlakyTokenizer(), StorageLayout(row_group_tokens=1)
    )
    assert has_same_rows(
        store.read().select("doc_id", "start"), [(0, 0), (1, 2), (2, 4)]
    )


def test_stored_corpus_has_expected_offsets_and_checksums(
    spark, data_dir, corpus, ids_of
):
    expected, start = [], 0
    for row in sorted(corpus, key=lambda row: row["doc_id"]):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert has_same_rows(queries.stored_tokens(spark, data_dir), expected)
