"""Tests for the predefined corpus queries on the sample tables."""

import html
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import regexp_replace

from reelmill.llm import queries
from reelmill.llm.__main__ import main
from reelmill.llm.html_extraction import extract_main_text
from tests.comparing import collect_rows, run_sql, get_sample_folder
from tests.llm.corpora import sort_rows_null_safe


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.01")


def collect_sql_rows(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


@pytest.mark.parametrize(
    "name",
    ["exact_duplicates", "near_duplicates", "deduplicated_passages", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, folder, name):
    actual = getattr(queries, name)(spark, folder).toArrow()
    expected = run_sql(queries.get_sql(name), folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )


def test_line_dedup_removes_duplicates_and_keeps_most_lines(spark, folder):
    rows = collect_rows(
        queries.deduplicated_lines(spark, folder), "n_lines", "n_removed", "text"
    )
    line_counts = Counter(
        line for *_, text in rows for line in text.split("\n") if line.strip()
    )
    assert max(line_counts.values()) == 1
    assert 0 < sum(row[1] for row in rows) < sum(row[0] for row in rows) / 2


def test_language_prediction_is_accurate_on_held_out_documents(spark, folder):
    true_labels = dict(collect_sql_rows("SELECT doc_id, lang FROM documents", folder))
    rows = collect_rows(queries.predicted_languages(spark, folder))
    assert {row[:2] for row in rows} == {
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in true_labels
    }
    is_correct = [
        lang == true_labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_source_mix_is_within_tolerance_of_targets(spark):
    mix_df = queries.source_mix(spark, get_sample_folder("sf0.1"))
    sources = collect_rows(
        mix_df.groupBy("source", "source_size", "target").sum("size", "taken")
    )
    assert sum(row[2] for row in sources) == pytest.approx(
        sum(row[3] for row in sources)
    )
    for _, source_size, target_size, total_size, sampled_size in sources:
        assert (
            source_size == total_size
            and abs(sampled_size - target_size) < 0.1 * total_size
        )


def test_extracts_article_text_with_or_without_semantic_markup(spark, folder):
    expected = []
    for page_id, url, page in collect_sql_rows(
        "SELECT page_id, url, html FROM pages", folder
    ):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(queries.page_texts(spark, folder))) == sorted(expected)
    generic_html = regexp_replace(
        "html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>"
    )
    pages_df = queries.read_corpus(spark, folder, "pages").withColumn(
        "html", generic_html
    )
    assert sorted(collect_rows(extract_main_text(pages_df))) == sorted(expected)


def test_finds_every_occurrence_of_base_licenses(spark, folder):
    phrases = {"gpl": "gnu general public license", "apache": "apache license"}
    phrases |= {"cc-by": "cc by", "mit": "mit license"}
    expected = []
    for doc_id, text in collect_sql_rows("SELECT doc_id, text FROM documents", folder):
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", text.encode().lower().decode())
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted({*matches.values()}))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    actual = collect_rows(
        queries.license_findings(spark, folder).drop("labels", "score")
    )
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(expected)


def test_cli_writes_all_result_rows(spark, folder, tmp_path):
    main(
        ["page_texts", "--inputs", folder, "--to-parquet", str(tmp_path / "texts")],
        spark,
    )
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert [(output_df.count(),)] == collect_sql_rows(
        "SELECT count(*) FROM pages", folder
    )
