"""All URLs here are made up."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.queries import URL_RULES, url_verdicts
from halfstar.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    apply_rules,
    filter_urls,
)
from tests.checking import get_physical_plan, run_sql
from tests.llm import corpus


def pages(spark, urls, *colliding_columns):
    df = spark.range(1).select(F.posexplode(F.lit(urls)).alias("page_id", "url"))
    return corpus.add_colliding_columns(df, *colliding_columns)


def mean_log_likelihood(examples, url, order):
    def get_ngrams(text):
        padded = "\x02" * (order - 1) + text.lower() + "\x03"
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for example in examples for ngram in get_ngrams(example)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def estimate_probability(ngram):
        smoothed = 1 / 256
        for counts in filter(
            None,
            (counts_by_context[ngram[start:-1]] for start in reversed(range(order))),
        ):
            smoothed = (counts[ngram[-1]] + len(counts) * smoothed) / (
                counts.total() + len(counts)
            )
        return smoothed

    return np.mean([math.log(estimate_probability(ngram)) for ngram in get_ngrams(url)])


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?q=/": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "://org/": ("org", "/", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org?u=http://b.com/de/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "x\ny://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", BLOCK),
        "http://telecom/fr/": ("telecom", "/fr/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = corpus.collect_and_check_columns(
        apply_rules(pages(spark, list(cases), "host", "rule"), URL_RULES)
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in actual
    } == cases


@pytest.mark.usefixtures("shuffled")
def test_scores_and_calibration_match_python_reference(spark):
    words = sorted(set(corpus.generate_text(60, 1).split()))
    examples = [(f"https://{word}.example/wiki", ALLOW) for word in words]
    examples += [(f"http://win-{word}.example/{len(word)}", BLOCK) for word in words]
    labeled_df = spark.createDataFrame(
        [*examples, *examples[:9], ("x", None)], "url string, verdict string"
    )
    model = UrlModel.fit(labeled_df, order=3)
    fold_by_url = dict(labeled_df.selectExpr("url", "pmod(xxhash64(url), 5)").collect())

    def log_ratio(url, held_out_fold=None):
        train_set = [
            (train_url, label)
            for train_url, label in examples
            if fold_by_url[train_url] != held_out_fold
        ]
        urls_by_class = (
            [train_url for train_url, label in train_set if label == verdict]
            for verdict in (ALLOW, BLOCK)
        )
        allow_score, block_score = (
            mean_log_likelihood(urls, url or "", 3) for urls in urls_by_class
        )
        return allow_score - block_score

    urls = [
        None,
        "",
        "🎬Ä🎬",
        "HTTPS://kalo.example/wiki",
        "twice",
        "twice",
        "http://win/" + "x1" * 20_000,
    ]
    actual = corpus.collect_and_check_columns(
        model.score(pages(spark, urls, "log_ratio", "gram"))
    )
    assert [row["log_ratio"] for row in actual] == pytest.approx(
        [log_ratio(row["url"]) for row in actual], abs=1e-8
    )
    class_means = [
        np.mean(
            [
                log_ratio(url, fold_by_url[url])
                for url, label in examples
                if label == verdict
            ]
        )
        for verdict in (ALLOW, BLOCK)
    ]
    assert len(actual) == len(urls) and model.threshold == pytest.approx(
        np.mean(class_means)
    )
    probabilities = 1 / (
        1
        + np.exp(
            [
                model.slope * (model.threshold - log_ratio(url, fold_by_url[url]))
                for url, _ in examples
            ]
        )
    )
    errors = np.abs(probabilities.reshape(2, -1) - [[1], [0]])
    assert model.held_out == pytest.approx(
        (len(examples), *(errors < 0.5).mean(axis=1), (errors**2).mean())
    )


def test_cross_validation_by_host_exposes_hostname_overfitting(spark):
    hosts = sorted(
        set(corpus.generate_text(200, 3).split()), key=lambda word: (-len(word), word)
    )[:60]
    urls = [
        (f"http://{host}.example/{page}", i % 2)
        for i, host in enumerate(hosts)
        for page in range(10)
    ]
    labeled_df = spark.createDataFrame(
        [(url, (ALLOW, BLOCK)[label]) for url, label in urls],
        "url string, verdict string",
    )
    by_url, by_host = (
        UrlModel.fit(labeled_df, fold_by_host=fold_by_host).held_out
        for fold_by_host in (False, True)
    )
    assert (
        min(by_url.allow_recall, by_url.block_recall) > 0.9
        and by_host.allow_recall + by_host.block_recall < 1.3
    )


def test_unmatched_urls_get_verdict_of_similar_urls(spark):
    words = sorted(set(corpus.generate_text(90, 2).split()))
    good_url = "https://{}.{}/library/{}-essay.html".format
    bad_url = "http://{}.{}/casino?bonus={}777".format
    urls = [good_url(word, "fine", word) for word in words[20:]] + [
        bad_url(word, "spam", word) for word in words[20:]
    ]
    urls += [
        make_url(word, "other", word)
        for word in words[:20]
        for make_url in (good_url, bad_url)
    ] + [bad_url("odd", "fine", "odd")]
    result_df = filter_urls(
        pages(spark, urls, "verdict"),
        [Rule(ALLOW, "fine", "/"), Rule(BLOCK, "spam", "/")],
    )
    actual = {
        row["url"]: row["verdict"]
        for row in corpus.collect_and_check_columns(result_df)
    }
    assert actual == {
        url: ALLOW if "essay" in url or ".fine/" in url else BLOCK for url in urls
    }
    assert "Python" not in get_physical_plan(result_df)


def test_learns_class_present_in_only_one_calibration_fold(spark):
    spam_df = pages(spark, [f"http://casino{i}.spam/bonus777" for i in range(40)])
    urls = [
        url
        for (url,) in spam_df.where("pmod(xxhash64(url), 5) = 0")
        .select("url")
        .collect()
    ]
    urls += [f"https://library{i}.fine/essay" for i in range(10)]
    unmatched = {
        "http://casino.other/bonus777": BLOCK,
        "https://library.other/essay": ALLOW,
    }
    result_df = filter_urls(
        pages(spark, [*urls, *unmatched]),
        [Rule(ALLOW, "fine", "/"), Rule(BLOCK, "spam", "/")],
    )
    assert (
        dict(result_df.where("rule IS NULL").select("url", "verdict").collect())
        == unmatched
    )


def test_model_defaults_to_allow_without_blocked_examples(spark):
    result_df = filter_urls(
        pages(spark, ["http://a.org/x", "http://b.org/y", "http://c.net/zzz", None]),
        URL_RULES,
    )
    assert result_df.select("verdict", "allow_probability").distinct().collect() == [
        (ALLOW, 0.5)
    ]


def test_report_uses_rule_verdict_and_falls_back_to_model(spark, sample_dir):
    report = url_verdicts(spark, sample_dir).toPandas()
    by_rule = report.rule.map(
        {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    )
    by_model = np.where(report.allow_probability >= 0.5, ALLOW, BLOCK)
    assert (
        sorted(report.page_id)
        == run_sql(sample_dir, "SELECT page_id FROM pages ORDER BY 1")[0].to_pylist()
    )
    assert 0 < by_rule.count() < len(report)
    assert report.verdict.tolist() == by_rule.where(by_rule.notna(), by_model).tolist()
