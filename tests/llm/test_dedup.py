"""Tests for exact, line-level and near-duplicate deduplication."""

import random
from itertools import combinations

import pytest

from tamiz.llm import queries, queries_sql
from tamiz.llm.components import connected_components
from tamiz.llm.crowds import find_dense_region_edges
from tamiz.llm.exact_dedup import drop_copies, find_copies, find_frequent_digests
from tamiz.llm.line_dedup import dedup_batch, dedup_lines
from tamiz.llm.lsh_forest import NUM_NEIGHBOURS, find_candidate_pairs
from tamiz.llm.near_dedup import drop_near_copies, find_near_duplicates
from tamiz.llm.sorted_runs import SortedRuns
from tests.compare import assert_rows_equal, rows_of, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    has_same_rows,
    split_words,
)

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.near_copies: queries_sql.NEAR_DUPLICATES,
}


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    assert_rows_equal(
        rows_of(query(spark, data_dir)), run_sql(SQL_BY_QUERY[query], data_dir)
    )


@pytest.mark.parametrize(
    "operator", [find_copies, drop_copies, dedup_lines, drop_near_copies]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_edge_case_documents(spark, [])).collect() == []


@pytest.mark.parametrize("min_copies", [2, 1000])
def test_exact_dedup_keeps_one_row_per_text_regardless_of_min_copies(spark, min_copies):
    expected, retained_rows = [], set()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [other[0] for other in EDGE_CASE_ROWS if (other[1] or "") == (text or "")]
        keep_id = max(set(ids) - {None}, default=None)
        expected.append(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id and (doc_id, text) not in retained_rows,
            )
        )
        retained_rows |= {(doc_id, text)} if doc_id == keep_id else set()
    docs_df = make_edge_case_documents(spark)
    assert has_same_rows(
        find_copies(docs_df, min_copies=min_copies).drop("text_sha256"), expected
    )
    result_df = drop_copies(docs_df, min_copies=min_copies)
    assert result_df.columns == docs_df.columns and has_same_rows(
        result_df.select("doc_id", "text"), retained_rows
    )


def test_frequent_digests_have_exact_counts_with_few_counters(spark):
    digest_expr = "sha2(string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE id END), 256) AS text_sha256"
    frequent_df = find_frequent_digests(
        spark.range(60_000).selectExpr(digest_expr, "id AS claim"),
        counters=256,
        min_copies=2,
    )
    assert has_same_rows(
        frequent_df.select("winner", "group_size"), [(59_997, 20_000), (59_971, 2000)]
    )


def reference_deduplicate_lines(rows):
    first_doc_ids = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: nulls_last(row[0])):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_keeps_lines_in_first_document(spark, batches):
    lines = [
        "nine long",
        "ten  longs",
        " TEN  LONGS\r",
        "ñññññññññ",
        "ññññññññññ",
        "ÑÑÑÑÑÑÑÑÑÑ",
        "",
        "\xa0ten  longs",
    ]
    lines += [generate_text(seed, 4) for seed in range(3000)]
    rows = EDGE_CASE_ROWS + [
        (10 + n, "\n".join(random.Random(n).choices(lines[: 8 + 70 * n], k=400)))
        for n in range(40)
    ]
    result_df = dedup_lines(make_edge_case_documents(spark, rows), batches)
    assert has_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_deduplicate_lines(rows),
    )
    assert has_same_rows(
        result_df.select("id", "lines", "`a.b`").distinct(), [("own",) * 3]
    )


def test_incremental_dedup_uses_compacted_runs_and_is_idempotent(spark, tmp_path):
    def process_batch(batch_id):
        text = "\n".join(f"line number {line}" for line in range(batch_id + 1))
        runs = SortedRuns(
            spark, f"{tmp_path}/it's here", fanout=2, buckets=3 + batch_id
        )
        return (
            dedup_batch(
                make_documents(spark, [(-batch_id, text)]), runs, f"day {batch_id}"
            )
            .first()
            .text,
            runs,
        )

    for batch_id in [0, 1, 2, 3, 4, 1]:
        text, runs = process_batch(batch_id)
        assert text == f"line number {batch_id}"
    assert [run.notes["level"] for run in runs.live()] == [0, 2] and runs.buckets == 3
    assert spark.catalog.listTables() == []

    plan = (
        runs.unseen(spark.range(9).selectExpr("id AS high", "id AS low"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        plan.toString().count("SortMergeJoin") == 2
        and plan.toString().count("Exchange") == 1
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (m, n)
        for (m, a), (n, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def make_near_duplicates(n, n_words=120):
    """Yield a text and variants with up to five words replaced; many are near duplicates of the original only."""
    rng = random.Random(n)
    original = generate_text(n, n_words).split()
    for i in range(n):
        edits = dict.fromkeys(
            rng.sample(range(n_words), i and rng.randint(1, 5)), f"x{rng.randrange(40)}"
        )
        yield " ".join(
            edits.get(position, word) for position, word in enumerate(original)
        )


def test_near_duplicate_components_match_brute_force(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    threshold_cases = [" ".join(reversed(words[:length])) for length in (21, 24, 28)]
    boilerplate = [
        f"{generate_text('shared', 100)} {generate_text(seed, 25)}"
        for seed in range(60)
    ]
    texts = [
        *make_near_duplicates(300),
        *make_near_duplicates(7),
        *chain,
        *threshold_cases,
        *boilerplate,
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    rows = sorted(
        [*EDGE_CASE_ROWS, *enumerate(texts, 100)], key=lambda row: nulls_last(row[0])
    )

    tokenized = [[word.lower() for word in split_words(row[1])] for row in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in tokenized
    ]
    roots = reference_connected_components(
        range(len(rows)), find_similar_pairs(shingle_sets, 85)
    )
    expected = [
        (row[0], len(shingle_sets[n]), rows[roots[n]][0], row[0] == rows[roots[n]][0])
        for n, row in enumerate(rows)
    ]
    assert has_same_rows(
        find_near_duplicates(make_edge_case_documents(spark, rows), 85), expected
    )


def test_near_dedup_keeps_one_row_per_component(spark, any_lookup):
    docs_df = make_edge_case_documents(spark)
    result_df = drop_near_copies(docs_df)
    assert result_df.columns == docs_df.columns
    assert has_same_rows(
        result_df.select("doc_id", "text", "lang", "source"),
        {row for row in EDGE_CASE_ROWS if row[0] != 5},
    )


def test_dense_region_candidates_are_bounded_and_share_longest_prefixes(spark):
    branch_expr = (
        "CASE WHEN id < 2000 THEN 5L ELSE shiftleft(id DIV 2, 48) + id END AS branch"
    )
    members_df = spark.range(3000).selectExpr(
        "1 root", "0 tree", branch_expr, "id AS node", "9 n_shingles", "true crowded"
    )
    pairs = set(map(tuple, find_candidate_pairs(members_df, 80).collect()))
    assert len(pairs) <= 3000 * NUM_NEIGHBOURS
    assert {pair for pair in pairs if pair[1] >= 2000} == {
        (node, node + 1) for node in range(2000, 3000, 2)
    }


def test_dense_region_edges_complete_components_with_small_tiles(spark):
    rng = random.Random(1)
    shingle_sets = [
        set(rng.sample(range(60), 56))
        | set(rng.sample(range(60, 999), rng.randint(0, 9)))
        for _ in range(120)
    ]
    edges = find_similar_pairs(shingle_sets, 85)
    partial_components = reference_connected_components(range(120), edges[::12])
    members_df = spark.createDataFrame(
        [(0, 0, *entry) for entry in partial_components.items()],
        ["root", "tree", "node", "component"],
    )
    shingle_rows = [
        (node, len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    new_edges = find_dense_region_edges(
        members_df,
        spark.createDataFrame(shingle_rows, ["node", "n_shingles", "shingles"]),
        85,
        8,
    ).collect()
    assert (
        partial_components
        != reference_connected_components(
            partial_components, [*partial_components.items(), *new_edges]
        )
        == reference_connected_components(partial_components, edges)
    )


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 600))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_per_task=80
    )
    assert dict(components_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
