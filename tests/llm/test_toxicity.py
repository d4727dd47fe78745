"""All abusive sentences here are made up for the tests."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import abuse_grammar
from halfstar.llm.abuse_lexicon import BASE_LEXICON
from halfstar.llm.queries import toxicity_scores
from halfstar.llm.toxicity import ToxicityModel
from tests.llm import corpus

GRAMMAR = abuse_grammar.compose_grammar()
CASCADE = abuse_grammar.build_cascade()
TOXIC_TEXTS = [
    "You are an idiot.",
    "you’re such a LOSER🎬",
    "What a stupid, worthless clown",
    "I will kill you!",
    "Kill yourself",
    "I hope you die",
    "I never lie, you moron",
    'He said "hello". You are scum',
    "It is not bad but you are pathetic",
]
CLEAN_TEXTS = [
    "You are not an idiot.",
    "I don't think you are stupid",
    "I will never hurt you",
    "She called him a moron.",
    "The note read “Go away. I will kill you” in red",
    "This command will kill the process",
    "The battery will die",
    "Take out the trash",
]


def run_transducers_sequentially(symbols):
    """Run each transducer in turn, one symbol at a time, and return the outputs and weights."""
    weights = np.ones(len(symbols))
    for transducer in CASCADE:
        state, outputs = 0, []
        for position, symbol in enumerate(symbols):
            outputs.append(transducer.outputs[state, symbol])
            weights[position] *= transducer.weights[state, symbol]
            state = transducer.targets[state, symbol]
        symbols = outputs
    return symbols, weights


def reference_clause_weights(text):
    symbol_by_term = {
        term: symbol
        for symbol, terms in abuse_grammar.TERMS_BY_SYMBOL.items()
        for term in terms
    }
    symbols = [
        symbol_by_term.get(token, abuse_grammar.WORD)
        for token in re.findall(r"[\w']+|[\",:.!?;\n]", f"{text}\n".lower())
    ]
    clauses = [[]]
    for symbol, weight in zip(*run_transducers_sequentially(symbols)):
        if symbol in abuse_grammar.MATCH_NAMES:
            clauses[-1].append(weight)
        elif symbol in abuse_grammar.CLAUSE_ENDS:
            clauses.append([])
        elif clauses[-1]:
            clauses[-1][-1] *= weight
    return [max(matches) for matches in clauses if matches]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, abuse_grammar.LINE_END), max_size=30))
def test_composed_grammar_matches_cascade_and_resets_at_line_end(symbols):
    outputs, weights = GRAMMAR.run(np.array(symbols, int))
    expected_outputs, expected_weights = run_transducers_sequentially(symbols)
    assert outputs.tolist() == expected_outputs and weights == pytest.approx(
        expected_weights
    )
    assert not GRAMMAR.targets[:, abuse_grammar.LINE_END].any()


def test_flags_only_targeted_abuse_that_is_not_negated_or_reported(spark):
    scored_df = ToxicityModel().score(
        corpus.documents(spark, enumerate(TOXIC_TEXTS + CLEAN_TEXTS))
    )
    assert {
        row.text for row in scored_df.where("score >= 0.5").select("text").collect()
    } == set(TOXIC_TEXTS)


def test_clause_weights_match_reference_on_long_and_edge_case_texts(spark):
    rng = random.Random(0)
    words = [terms[0] for terms in abuse_grammar.TERMS_BY_SYMBOL.values()] + [
        "ül",
        "kalo",
        "STUPID$$$",
    ]
    texts = [" ".join(rng.choices(words, k=length)) for length in range(200)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *TOXIC_TEXTS[:1] * 2,
        corpus.generate_text(600_000, 1) + " you idiot",
        "scum " * 50_000,
    ]
    docs = corpus.documents(
        spark, zip(itertools.cycle([1, None]), texts), "score", "Toxic_Weight"
    )
    actual = corpus.collect_and_check_columns(ToxicityModel().score(docs))
    assert len(actual) == len(texts)
    for row in actual:
        expected = reference_clause_weights(row["text"] or "")
        assert [clause["weight"] for clause in row["toxic_clauses"]] == pytest.approx(
            expected
        )
        assert row["toxic_weight"] == pytest.approx(sum(expected)) and 0 < row[
            "score"
        ] < (1 if expected else 0.02)


def test_clause_spans_use_byte_offsets(spark):
    text = "Ça va… «Bien». Du, you idiot! Fine.\nWe will hurt them"
    (clauses,) = (
        ToxicityModel()
        .score(corpus.documents(spark, [(1, text)]))
        .select("toxic_clauses")
        .first()
    )
    actual = [(text.encode()[start:end], kind) for start, end, kind, _ in clauses]
    assert actual == [(b"Du, you idiot", "insult"), (b"We will hurt them", "threat")]


def test_fit_without_usable_labels_returns_default_model_that_round_trips(
    spark, tmp_path
):
    docs = corpus.documents(spark, [(1, "a"), (2, None), (None, "b")], "label", "entry")
    labels = spark.createDataFrame(
        [(1, None), (2, 7), (None, 1), (9, 0)], "doc_id long, toxic int"
    )
    ToxicityModel.fit(docs, labels).save(spark, str(tmp_path / "model.json"))
    model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert (model.lexicon, tuple(model.coefficients)) == (
        BASE_LEXICON,
        ToxicityModel().coefficients,
    )


@pytest.mark.parametrize("toxic_every", [2, 9])
def test_learns_new_insults_without_leaking_held_out_labels(
    spark, tmp_path, toxic_every
):
    # Held-out labels are flipped so that leakage into training would show up as lower accuracy.
    rng = random.Random(1)
    insults = ["grukh", "vorx", *(f"blörg{suffix}" for suffix in "abcdefghijklmnop")]
    true_labels = np.arange(900) % toxic_every == 0
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(900)]
    )
    texts = []
    for doc_id, is_toxic in enumerate(true_labels):
        lines = corpus.generate_text(60 + doc_id % 200, doc_id).split("\n")
        for line_index in rng.sample(range(len(lines)), 4 * is_toxic):
            lines[line_index] += f" {rng.choice(insults)}"
        texts.append("\n".join(lines))
    pq.write_table(corpus.table(enumerate(texts)), tmp_path / "documents.parquet")
    labels = pa.table(
        {"doc_id": range(900), "toxic": (true_labels ^ held_out).astype(int)}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    report = toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    np.testing.assert_array_equal(report.held_out, held_out)
    np.testing.assert_array_equal(report.predicted, report.score >= 0.5)
    assert (report.predicted == true_labels)[held_out].mean() > 0.99
