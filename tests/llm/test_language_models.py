"""Tests for context-tree weighting and the unigram baseline against sequential reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tamiz.llm import queries
from tamiz.llm.additive import score_documents
from tamiz.llm.context_tree import build_context_tree_model
from tamiz.llm.unigrams import build_unigram_model
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


class SequentialTree:
    """Textbook context-tree weighting, which updates every node on the context path after each bit."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_ratios = defaultdict(float)

    def log10_probability(self, text, learn=False):
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        log_prob = 0.0
        for byte_index in range(self.depth, len(data)):
            bits = f"{data[byte_index]:08b}"
            for bit_index in range(8):
                path = [
                    (data[byte_index - depth : byte_index], bits[:bit_index])
                    for depth in range(self.depth, -1, -1)
                ]
                log_prob += math.log10(
                    self.probability(path, int(bits[bit_index]), learn)
                )
        return log_prob

    def probability(self, path, bit, learn):
        weighted_prob = None
        for node in path:
            kt_estimate = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            weighted_prob = weighted_prob or kt_estimate
            weight = (1 + math.tanh(self.log_ratios[node] / 2)) / 2
            if learn:
                self.counts[node][bit] += 1
                self.log_ratios[node] += math.log(kt_estimate / weighted_prob)
            weighted_prob = weight * kt_estimate + (1 - weight) * weighted_prob
        return weighted_prob


def reference_word_scores(texts, training_texts):
    def tokenize(text):
        return [*(word.lower() for word in split_words(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), score, total


@pytest.mark.parametrize(("depth", "frequent_events"), [(2, 0), (4, 150)])
def test_context_tree_scores_match_sequential_reference(spark, depth, frequent_events):
    texts = [
        None,
        "",
        "A",
        "zq!",
        "Ünï 漢字\0",
        "ab" * 50,
        "ab" * 50,
        *(generate_text(seed, 30) for seed in range(12)),
    ]
    tree = SequentialTree(depth)
    for doc_id, text in enumerate(texts):
        tree.log10_probability(text, learn=doc_id % 3 != 0)
    models = {"bytes": build_context_tree_model(depth)}
    scored_df = score_documents(
        make_documents(spark, enumerate(texts)),
        models,
        F.expr("doc_id % 3 != 0"),
        frequent_events,
    )
    actual = [row.bytes.score for row in scored_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(list(map(tree.log10_probability, texts)), rel=1e-9)


@pytest.mark.parametrize(
    ("rows", "smallest_trained"),
    [(EDGE_CASE_ROWS, 4), (EDGE_CASE_ROWS[:6], 99), ([], 0)],
)
def test_scores_every_row_even_without_training_data(spark, rows, smallest_trained):
    models = {"words": build_unigram_model(), "bytes": build_context_tree_model()}
    scored_rows = score_documents(
        make_edge_case_documents(spark, rows),
        models,
        F.col("doc_id") >= smallest_trained,
        2000,
    ).collect()
    training_texts = [row[1] for row in rows if (row[0] or 0) >= smallest_trained]
    expected = sorted(reference_word_scores([row[1] for row in rows], training_texts))
    assert sorted(tuple(row.words) for row in scored_rows) == [
        pytest.approx(row) for row in expected
    ]
    assert all(row.bytes.score < 0 for row in scored_rows)
    assert training_texts or all(
        row.bytes.score == pytest.approx(-row.bytes.n * math.log10(256))
        for row in scored_rows
    )


def test_corpus_scores_match_reference_and_held_out_texts_compress(
    spark, data_dir, corpus
):
    held_out_by_id = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
        for row in corpus
    }
    training_texts = [
        row["text"] for row in corpus if not held_out_by_id[row["doc_id"]]
    ]
    expected = dict(
        zip(
            held_out_by_id,
            reference_word_scores([row["text"] for row in corpus], training_texts),
        )
    )
    rows = rows_of(queries.language_model_scores(spark, data_dir))
    assert sorted((row["doc_id"], row["held_out"]) for row in rows) == sorted(
        held_out_by_id.items()
    )
    for row in rows:
        actual = row["n_tokens"], row["n_known"], row["base_score"], row["train_tokens"]
        assert actual == pytest.approx(expected[row["doc_id"]], rel=1e-9)
    assert mean(row["bits_per_byte"] for row in rows if row["held_out"]) < 3
