"""Tests for text cleaning, vocabularies, encoding and sketches."""

import math
import random
import sys
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tamiz.operators.cleaning import Cleaner, Standardiser
from tamiz.operators.lookup import ROW_LIMIT_SETTING
from tamiz.operators.sequences import Encoder, pad_token_ids
from tamiz.operators.sketches import estimate_frequent_tokens
from tamiz.operators.vocabulary import fit_fold_vocabularies, fit_vocabulary
from tamiz.plans import encoding, text
from tamiz.session import clone_session
from tests import by_hand
from tests.awkward_tables import TEXTS
from tests.compare import rows_of, table


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, text string")


def column(df, name):
    return [row[name] for row in sorted(rows_of(df), key=lambda row: row["id"])]


def test_cleaning_rules(spark, awkward_dir, any_lookup):
    expected = {
        None: "nan",
        "": "",
        "HOLA,mundo ¿Qué ab2": "holamundo",
        "xHTTPs://a.example/c fin http www. www.x.example z": "x fin http www z",
        "ht.tp://a h ttp": "httpa h ttp",
        "a\x1cb\xa0c d​e": "a b c",
        "ábc def": "def",
        "ΟΔΟΣ İZ": "οδος",
        "el gatos casas eran perros tag user": "gata el gatos tag user",
    }
    cleaned_df = Cleaner.from_tables(spark, awkward_dir).tokenize(
        texts(spark, expected)
    )
    assert list(map(" ".join, column(cleaned_df, "tokens"))) == list(expected.values())


def test_measure_counts_tokens_at_each_cleaning_stage(spark, awkward_dir, any_lookup):
    counts_df = Cleaner.from_tables(spark, awkward_dir).measure(
        texts(spark, [" El gato, ... ¿sí? 2 ", "", None])
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (0, 4, 2, 1),
        (1, 0, 0, 0),
        (2, 1, 1, 1),
    ]


def test_tokenize_splits_only_on_unicode_whitespace(spark):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode >> 4)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    token_lists = column(
        Standardiser().tokenize(texts(spark, [f"a{char}b" for char in chars])), "tokens"
    )
    assert [len(tokens) == 2 for tokens in token_lists] == [
        char.isspace() for char in chars
    ]


def test_broadcast_and_join_cleaning_match_for_all_code_points(spark, awkward_dir):
    words = [
        f"a{chr(code_point)}b"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    values = [
        *TEXTS,
        *(
            " ".join(words[start : start + 1000])
            for start in range(0, len(words), 1000)
        ),
    ]
    broadcast_tokens, join_tokens = (
        column(
            Cleaner.from_tables(session, awkward_dir).tokenize(texts(session, values)),
            "tokens",
        )
        for session in (spark, clone_session(spark, {ROW_LIMIT_SETTING: "0"}))
    )
    assert broadcast_tokens == join_tokens and sum(map(len, broadcast_tokens)) > 100_000


def test_vocabulary_breaks_ties_in_descending_order_and_counts_oov_tokens_as_unknown(
    spark,
):
    df = spark.createDataFrame([(list("aabbcéz"),), ([],)], "tokens array<string>")
    expected = [(0, "", 0), (1, "[UNK]", 2), (2, "b", 2), (3, "a", 2), (4, "é", 1)]
    assert sorted(map(tuple, fit_vocabulary(df, 5).collect())) == expected
    assert sorted(map(tuple, fit_vocabulary(df.limit(0), 5).collect())) == [
        (0, "", 0),
        (1, "[UNK]", 0),
    ]
    with pytest.raises(ValueError, match="reserved"):
        fit_vocabulary(df, 1)


def test_token_seen_only_in_held_out_fold_is_encoded_as_unknown(spark, any_lookup):
    values = [
        (0, 1, ["own", "both", "both", "cut"]),
        (1, 2, ["both", "other", "own"]),
        (2, 2, []),
    ]
    df = spark.createDataFrame(values, "id int, fold int, tokens array<string>")
    encoded_df = Encoder(fit_fold_vocabularies(df, 10, [1, 2]), by="fold").encode(df, 3)
    assert column(encoded_df.select("id", pad_token_ids(3)), "token_ids") == [
        [2, 4, 4],
        [2, 1, 3],
        [0, 0, 0],
    ]


def test_low_capacity_sketch_stays_within_error_bound(spark):
    rng = random.Random(1)
    token_lists = [
        [str(int(rng.paretovariate(0.6))) for _ in range(5)] for _ in range(45_000)
    ]
    exact_counts = Counter(token for tokens in token_lists for token in tokens)
    df = spark.createDataFrame(
        [(tokens,) for tokens in token_lists], "tokens array<string>"
    ).coalesce(2)
    estimates = dict(estimate_frequent_tokens(df, capacity=50).collect())
    assert 50 <= len(estimates) <= 100 < len(exact_counts)
    assert all(
        0 <= n - estimates.get(token, 0) <= exact_counts.total() / 50
        for token, n in exact_counts.items()
    )


@pytest.fixture(scope="module")
def cleaned_tweets(data_dir):
    clean = by_hand.make_cleaner(data_dir)
    return [{**row, "tokens": clean(row["text"])} for row in table(data_dir, "tweets")]


@pytest.fixture(scope="module")
def corpora(cleaned_tweets):
    tokens_by_corpus = defaultdict(list)
    for row in cleaned_tweets:
        tokens_by_corpus[row["corpus_id"]].append(row["tokens"])
    return tokens_by_corpus


def test_approx_vocabulary(spark, data_dir, cleaned_tweets):
    train_rows = [
        row
        for row in cleaned_tweets
        if row["official_split"] == "train" and row["hs"] is not None
    ]
    exact_counts = Counter(token for row in train_rows for token in row["tokens"])
    max_error = math.ceil(exact_counts.total() / 50_000)
    entries = (
        encoding.approx_vocabulary(spark, data_dir)
        .orderBy(F.desc("n_estimate"), F.desc("token"))
        .collect()
    )
    assert [entry.token_id for entry in entries] == list(range(2, 1000))
    assert all(
        abs(entry.n_estimate - exact_counts[entry.token]) <= max_error
        for entry in entries
    )
    in_vocab_counts = [exact_counts.pop(entry.token) for entry in entries]
    assert max(exact_counts.values()) <= min(in_vocab_counts) + 2 * max_error


def test_approx_distinct_tokens(spark, data_dir, corpora):
    rows = text.approx_distinct_tokens(spark, data_dir).collect()
    distinct_tokens = {
        corpus: set().union(*token_lists) for corpus, token_lists in corpora.items()
    }
    assert sorted(row.corpus_id for row in rows) == sorted(corpora)
    for row in rows:
        assert row.n_tokens == sum(map(len, corpora[row.corpus_id]))
        assert row.distinct_estimate == pytest.approx(
            len(distinct_tokens[row.corpus_id]), rel=0.05, abs=3
        )
        assert row.total_distinct_estimate == pytest.approx(
            len(set().union(*distinct_tokens.values())), rel=0.05
        )


def test_approx_length_quantiles(spark, data_dir, corpora):
    rows = text.approx_length_quantiles(spark, data_dir).collect()
    assert sorted(row.corpus_id for row in rows) == sorted(corpora)
    for row in rows:
        lengths = sorted(map(len, corpora[row.corpus_id]))
        assert (row.n_rows, row.n_over_120) == (
            len(lengths),
            sum(length > 120 for length in lengths),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(lengths)))
            assert (
                estimate
                in lengths[min_rank - 1 : math.ceil((quantile + 0.005) * len(lengths))]
            )
