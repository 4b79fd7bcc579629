"""Tests for language identification. All pages and URLs are synthetic."""

import pytest

from tamiz.llm import queries
from tamiz.llm.language import (
    extract_document_features,
    fit_trigram_model,
    predict_languages,
    filter_by_language,
    extract_page_features,
)
from tests.compare import rows_of, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    has_same_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
# Equally frequent in the English and Spanish training data.
LANGUAGE_NEUTRAL_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, f"{generate_text(seed, 100, lang)} {LANGUAGE_NEUTRAL_WORD}", lang)
        for seed in range(20)
        for lang in ("en", "es")
    ]
    return fit_trigram_model(
        extract_document_features(make_documents(spark, [*rows, (99, "rare", "xx")]))
    )


def test_extracts_visible_text_declared_language_and_host(spark):
    html = "<HTML xml:lang='ES-mx'><script>x = '</p>'</script><!-- <p>no</p> --><p>uno&nbsp;dos<nav>no</nav><style>no"
    pages_df = spark.createDataFrame(
        [(1, "HTTPS://me@Www.Example.es:80/a.b", html), (2, None, None)], PAGES_SCHEMA
    )
    actual = [
        (row.text.split(), row.declared, row.host)
        for row in extract_page_features(pages_df).orderBy("page_id").collect()
    ]
    assert actual == [(["uno", "dos"], "es", "www.example.es"), ([], None, None)]


def test_metadata_features_resolve_ambiguous_text_and_long_text_overrides_them(
    spark, model, any_lookup
):
    def make_page(host, text, declared_lang=""):
        return f"https://{host}/", f'<html lang="{declared_lang}"><p>{text}'

    hosts = [
        ("a.sol.es", "es", 60),
        ("b.mar.es", "es", 60),
        ("a.sun.uk", "en", 60),
        ("b.sea.uk", "en", 60),
    ]
    hosts += [("es.sea.uk", "es", 20), ("a.luz.uk", "es", 20)]
    labelled_pages = [
        make_page(host, generate_text(seed, 30, lang), lang)
        for host, lang, n_pages in hosts
        for seed in range(n_pages)
    ]
    expected = {
        make_page("new.es", LANGUAGE_NEUTRAL_WORD): "es",
        make_page("new.uk", LANGUAGE_NEUTRAL_WORD): "en",
        make_page("new.luz.uk", LANGUAGE_NEUTRAL_WORD): "es",
        make_page("new.sea.uk", LANGUAGE_NEUTRAL_WORD): "en",
        make_page("es.sea.uk", LANGUAGE_NEUTRAL_WORD): "es",
        make_page("one.org", LANGUAGE_NEUTRAL_WORD, "es"): "es",
        make_page("two.net", LANGUAGE_NEUTRAL_WORD, "en"): "en",
        make_page("a.sol.es", generate_text(0, 50), "es"): "en",
        make_page("a.sol.es", "съешь же ещё этих булок", "es"): "und",
        make_page("a.sol.es", "12 + 34", "es"): "und",
    }
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate([*expected, *labelled_pages])],
        PAGES_SCHEMA,
    )
    predictions = (
        predict_languages(
            extract_page_features(pages_df), model, wanted=["es"], min_confidence=0.5
        )
        .orderBy("page_id")
        .collect()
    )
    assert [row.language for row in predictions[: len(expected)]] == list(
        expected.values()
    )
    assert all(
        row.kept == (row.language == "es") and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_filter_drops_undetermined_languages_and_corrects_labels(spark, model):
    spanish_rows = [
        (20, generate_text(0, 20, "es"), "en", "a"),
        (21, generate_text(1, 20, "es"), None, None),
    ]
    docs_df = make_edge_case_documents(spark, EDGE_CASE_ROWS + spanish_rows)
    filtered_df = filter_by_language(docs_df, model)
    expected = [row for row in EDGE_CASE_ROWS if len(row[1] or "") > 50] + [
        (*row[:2], "es", row[3]) for row in spanish_rows
    ]
    assert filtered_df.columns == docs_df.columns and has_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source"), expected
    )


@pytest.mark.parametrize("rows", [[(1, "words")], []])
def test_predicts_undetermined_without_training_labels(spark, rows):
    features_df = extract_document_features(make_documents(spark, rows))
    predictions_df = predict_languages(
        features_df, fit_trigram_model(features_df)
    ).select("language", "confidence", "kept")
    assert has_same_rows(predictions_df, [("und", 0.0, False)] * len(rows))


def test_identifies_held_out_documents_without_declared_language(
    spark, data_dir, corpus
):
    features_df = extract_document_features(queries.read_corpus_table(spark, data_dir))
    model = fit_trigram_model(
        features_df.filter(~queries.held_out(3)), rows_per_language=50
    )
    unlabelled_df = features_df.filter(queries.held_out(3)).selectExpr(
        "doc_id", "text", "string(null) AS declared", "host"
    )
    true_labels = {row["doc_id"]: row["lang"] for row in corpus}
    is_correct = [
        true_labels[row.doc_id] in (row.language, None)
        for row in predict_languages(unlabelled_df, model).collect()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_predicts_language_for_all_documents_and_pages(spark, data_dir, corpus):
    rows = rows_of(queries.identified_languages(spark, data_dir))
    assert len(rows) == len(corpus) + len(table(data_dir, "pages"))
    assert sum(
        row["kept"] and row["declared"] in (row["language"], None) for row in rows
    ) >= 0.97 * len(rows)
