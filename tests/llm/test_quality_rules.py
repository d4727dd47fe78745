import functools
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.llm.frames import BROADCAST_SETTING
from halfstar.llm.quality_rules import QualityRules, evaluate_quality, text_metrics
from halfstar.llm.queries import quality_rule_report
from halfstar.llm.queries_sql import QUALITY_RULE_REPORT
from tests.checking import (
    assert_tables_equal,
    get_physical_plan,
    rows_of,
    run_sql,
    session_settings,
)
from tests.llm import corpus

BOILERPLATE_TEXT = corpus.generate_text(120, 999)


def reference_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + step
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for step in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def reference_kept_lines(texts):
    """Map each text to its lines after boilerplate removal. Expects one host's distinct texts, ordered by ID."""

    def line_key(line):
        words = line.encode().split()
        is_short_sentence = (
            len(words) in (1, 2) and re.search(rb".[.!?]$", words[-1]) is not None
        )
        return "".join(filter(str.isalpha, line)).lower(), is_short_sentence

    texts_by_key = defaultdict(list)
    for text in texts:
        for key in set(map(line_key, text.split("\n"))):
            texts_by_key[key].append(text)
    frequent_keys = {
        key
        for key, docs in texts_by_key.items()
        if key[0] and len(docs) > max(5, key[1] * 0.02 * len(texts))
    }
    frequent_chars = {
        text: sum(
            len(line) + 1
            for line in text.split("\n")
            if line_key(line) in frequent_keys
        )
        for text in texts
    }

    @functools.cache
    def completeness_key(text):
        sizes = {
            line_key(line): len(line) + 1 for line in sorted(text.split("\n"), key=len)
        }
        return (
            sum(sizes[key] for key in frequent_keys & set(sizes)),
            -frequent_chars[text],
        )

    def should_keep(line, text):
        mostly_duplicated = [
            other
            for other in texts_by_key[line_key(line)]
            if 2 * frequent_chars[other] > len(other)
        ]
        is_article = 2 * len(mostly_duplicated) > len(texts_by_key[line_key(line)])
        return line_key(line) not in frequent_keys or (
            is_article and text == max(mostly_duplicated, key=completeness_key)
        )

    return {
        text: [line for line in text.split("\n") if should_keep(line, text)]
        for text in texts
    }


def test_report_matches_python_reference_and_sql(spark, tmp_path):
    rows = corpus.make_edge_case_rows()
    rows += [
        (i, f"{BOILERPLATE_TEXT}\n{corpus.generate_text(9 * i, 500 + i % 3)}", "hot")
        for i in range(1, 30)
    ]
    rows += [
        (i, corpus.generate_text(55, i) + "\nSo." * (i < 107), None)
        for i in range(100, 500)
    ]
    pq.write_table(corpus.table(rows), tmp_path / "documents.parquet")
    rows, expected = (
        sorted((doc_id, text or "", host) for doc_id, text, host in rows),
        [],
    )
    kept_lines = {
        host: reference_kept_lines(
            {text: 0 for _, text, row_host in rows if row_host == host}
        )
        for host in (None, "hot")
    }
    for doc_id, text, host in rows:
        metrics = reference_metrics(text)
        lines = kept_lines[host][text]
        failed = metrics[0] < 50 or 2 * metrics[4] > metrics[0]
        kept_share = len("\n".join(lines)) / len(text) if text else 1
        n_removed = text.count("\n") + 1 - len(lines)
        expected.append(
            (
                doc_id,
                *metrics,
                failed,
                not failed and kept_share >= 0.5,
                n_removed,
                kept_share,
            )
        )
    report = quality_rule_report(spark, str(tmp_path))
    assert rows_of(report) == expected
    assert_tables_equal(report, run_sql(tmp_path, QUALITY_RULE_REPORT))


def test_text_metrics_match_known_values(spark):
    cases = {
        "": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x\na b\tc": (7, 7, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "<🎬>\n \n \n<🎬>\n<🎬> \nx y": (4, 12, 6, 1, 0),
    }
    result_df = spark.createDataFrame(zip(cases), "text string").select(
        "text", text_metrics(F.col("text"))
    )
    assert dict(result_df.collect()) == cases


@pytest.mark.usefixtures("either_join")
def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    def make_page(seed, n_words):
        return f"{corpus.generate_text(n_words, seed)}\nPage {seed}, all rights RESERVED\n{seed}\n{BOILERPLATE_TEXT}"

    rows = [(i, make_page(i, 400), None) for i in range(6)] + [
        (None, make_page(6, 60), None)
    ]
    rows += [(10 + i, make_page(i, 60), "small") for i in range(5)]
    rows += [
        (doc_id, corpus.generate_text(80, 20), "mirror")
        for doc_id in (20, 20, 20, *range(20, 27))
    ]
    rows += [
        (30, None, None),
        (31, corpus.generate_text(49, 31)),
        (32, corpus.generate_text(50, 32)),
        (33, "buy it now " * 30),
    ]
    result_df = evaluate_quality(
        corpus.documents(spark, rows, "kept", "N_WORDS", "host", "lines")
    )
    actual = corpus.collect_and_check_columns(result_df)

    assert len(actual) == len(rows)
    assert {row["doc_id"] for row in actual if row["base_failed"]} == {30, 31, 33}
    assert {row["doc_id"] for row in actual if not row["kept"]} == {None, 30, 31, 33}
    for row in actual:
        if row["doc_id"] in range(6):
            assert (
                row["kept_text"]
                == f"{corpus.generate_text(400, row['doc_id'])}\n{row['doc_id']}"
            )
        elif row["doc_id"] is not None:
            assert (row["kept_text"], row["n_frequent_lines"], row["kept_share"]) == (
                row["text"] or "",
                0,
                1,
            )
    assert "Python" not in get_physical_plan(result_df)


def test_keeps_lines_within_max_line_share(spark):
    rows = [
        (i, corpus.generate_text(60, i) + f"\n{BOILERPLATE_TEXT}" * (i < 8))
        for i in range(40)
    ]
    result_df = evaluate_quality(
        corpus.documents(spark, rows), rules=QualityRules(max_line_share=0.2)
    )
    assert result_df.filter("NOT kept OR kept_text <> text").isEmpty()


def test_removes_only_frequent_lines_from_long_texts(spark):
    shared_lines = corpus.generate_text(120_000, 0, line_words=6).split("\n")
    unique_texts = {i: corpus.generate_text(60, 1 + i) for i in range(12)}
    n_shared = [len(shared_lines)] * 6 + [1, 2, 3, 4, 7, 8]
    rows = [
        (i, "\n".join([*shared_lines[:n], unique_texts[i], shared_lines[0]]))
        for i, n in enumerate(n_shared)
    ]
    result_df = evaluate_quality(corpus.documents(spark, rows)).select(
        "doc_id", "kept_text", "n_frequent_lines"
    )
    expected = [(i, unique_texts[i], n + 1) for i, n in enumerate(n_shared)]
    # Lines that occur mostly in the long texts are kept in the first of them.
    expected[0] = (0, "\n".join([*shared_lines[1:], unique_texts[0]]), 2)
    assert sorted(result_df.collect()) == expected


@pytest.mark.usefixtures("either_join")
def test_keeps_most_complete_article_copy_without_host_footer(spark):
    article = corpus.generate_text(600, 700).split("\n")
    footer = "Published by the invented evening paper"
    edited_copies = [
        [*article[:i], corpus.generate_text(12, 800 + i), *article[i + 1 :]]
        for i in range(20)
    ]
    texts = [
        "\n".join(lines)
        for lines in [*edited_copies, article[:30], article * 2, article]
    ]
    texts += [corpus.generate_text(90, i) for i in range(30)]
    result_df = evaluate_quality(
        corpus.documents(spark, enumerate(f"{text}\n{footer}" for text in texts))
    )
    assert (
        sorted(result_df.filter("kept").select("doc_id", "kept_text").collect())
        == list(enumerate(texts))[22:]
    )


def test_keeps_rare_short_sentences_but_removes_footers_on_large_host(spark):
    bodies = [
        corpus.generate_text(60, i) + "\nAnd." * (i < 9) + "\nOf the!" * (i < 7)
        for i in range(500)
    ]
    footers = [
        "\nAll rights reserved." * (i < 6) + "\nRead more..." * (i % 9 == 0)
        for i in range(500)
    ]
    result_df = evaluate_quality(
        corpus.documents(spark, enumerate(map(str.__add__, bodies, footers)))
    )
    assert sorted(result_df.select("doc_id", "kept_text").collect()) == list(
        enumerate(bodies)
    )


@pytest.mark.parametrize(
    "limit", ["32m", "480", "-1"], ids=["broadcast", "sifted", "shuffled"]
)
def test_removes_lines_shared_by_six_or_more_documents_on_hot_host(spark, limit):
    footers = [*corpus.generate_text(600, 2000).split("\n"), "Home"]
    bodies = [
        corpus.generate_text(60, i) + "\nOnly five pages say this" * (i < 5)
        for i in range(1000)
    ]
    suffixes = [f"\n{footer}" for footer in footers * 6] + ["\nBack to top"] * 500
    suffixes += [""] * (len(bodies) - len(suffixes))
    docs = corpus.documents(
        spark, enumerate(text + footer for text, footer in zip(bodies, suffixes))
    )
    with session_settings(spark, {BROADCAST_SETTING: limit}):
        result_rows = corpus.collect_and_check_columns(evaluate_quality(docs))
    actual = sorted(
        (row["doc_id"], row["kept_text"], row["n_frequent_lines"])
        for row in result_rows
    )
    assert actual == [
        (i, text, suffixes[i].count("\n")) for i, text in enumerate(bodies)
    ]


def test_keeps_lines_shorter_than_min_line_letters(spark):
    bodies = [f"{corpus.generate_text(60, i)}\nYes." for i in range(6)]
    docs = corpus.documents(spark, enumerate(f"{text}\nHome" for text in bodies))
    result_df = evaluate_quality(docs, rules=QualityRules(min_line_letters=4))
    assert sorted(result_df.select("doc_id", "kept_text").collect()) == list(
        enumerate(bodies)
    )


def test_max_line_share_must_be_non_negative():
    assert QualityRules(max_line_share=0) == QualityRules()
    with pytest.raises(ValueError, match="max_line_share"):
        QualityRules(max_line_share=-0.01)
