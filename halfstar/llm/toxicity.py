"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Lines containing an insulting or violent word are run through the composed ``abuse_grammar`` transducer. A match's
weight is the product of its word weight and the arc weights up to the next match, and each clause takes the weight
of its best match. A logistic function maps the total clause weight and its density to a probability.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.abuse_grammar import (
    ABUSE,
    CLAUSE_ENDS,
    DOOM,
    HARM,
    LINE_END,
    MATCH_NAMES,
    compose_grammar,
)
from halfstar.llm.abuse_lexicon import (
    BASE_LEXICON,
    TOKENIZE_BLOCK_BYTES,
    TokenizedTexts,
    learn_lexicon,
    sort_entries_by_weight,
)
from halfstar.llm.batches import to_list_array, map_texts
from halfstar.llm.examples import labelled_sample
from halfstar.llm.frames import store, with_struct_fields
from halfstar.llm.transducers import Transducer
from halfstar.sources import files
from halfstar.sources.scratch import discard

_CLAUSE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "weight": pa.float64(),
    }
)
_RESULT_COLUMNS = (
    "toxic_clauses array<struct<start int, end int, kind string, weight double>>, "
    "toxic_weight double, toxic_density double, score double"
)
# Density is 0.5 at this clause weight per token, with 100 added to the token count for smoothing.
_HALF_DENSITY, _ADDED_TOKENS = 0.005, 100
_PRIOR_STRENGTH = 0.5
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients for the intercept, ``log(1 + toxic_weight)`` and ``toxic_density``.

    The defaults require no labelled data and classify a short English text with one targeted insult as toxic.
    """

    lexicon: Mapping[str, float] = field(default_factory=BASE_LEXICON.copy)
    coefficients: Sequence[float] = (-4.5, 2.5, 4.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_examples: int = 20_000,
    ) -> ToxicityModel:
        """Fit the lexicon and coefficients on the full texts of a deduplicated ``labelled_sample``.

        The coefficients are regularized towards the defaults, and equal them if there are no examples.
        """
        examples_df = store(
            labelled_sample(docs, labels, label, max_examples)
            .select("label", "text")
            .distinct()
        )
        model = cls(learn_lexicon(examples_df))
        features_df = store(
            model.score(examples_df).select("label", "toxic_weight", "toxic_density")
        )
        is_toxic, weight, density = (
            np.array(sorted(features_df.collect())).reshape(-1, 3).T
        )
        discard(examples_df, features_df)
        return replace(
            model,
            coefficients=_calibrate(
                _build_features(weight, density), is_toxic, model.coefficients
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxic_clauses``, their total ``toxic_weight``, ``toxic_density`` and the probability ``score``.

        Each clause has ``start`` and ``end`` byte offsets and the ``kind`` and ``weight`` of its best match (the
        first on a tie). Results depend only on the row's full ``text``. A null or empty text has no clauses
        and gets the same score as any other text without toxic clauses.
        """
        grammar = compose_grammar()
        sorted_entries = sort_entries_by_weight(self.lexicon)
        coefficients = self.coefficients
        word_weights = np.array(
            [*map(self.lexicon.get, sorted_entries.to_pylist()), 1.0]
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            tokenized = TokenizedTexts.of(texts)
            entry_idx = tokenized.first_fits(sorted_entries)
            roles = np.where(entry_idx < len(sorted_entries), ABUSE, tokenized.roles())
            doc_idx, clauses = _match_clauses(
                grammar, tokenized, roles, word_weights[entry_idx]
            )
            weight = np.bincount(doc_idx, clauses.field("weight"), len(texts)).astype(
                float
            )
            density = weight / (
                weight + _HALF_DENSITY * (np.bincount(tokenized.docs) + _ADDED_TOKENS)
            )
            clauses_by_doc = to_list_array(
                clauses, np.bincount(doc_idx, minlength=len(texts))
            )
            columns = [
                clauses_by_doc,
                weight,
                density,
                _probabilities(_build_features(weight, density), coefficients),
            ]
            return pa.StructArray.from_arrays(
                columns, ["toxic_clauses", "toxic_weight", "toxic_density", "score"]
            )

        return with_struct_fields(
            docs,
            map_texts(
                score_batch, _RESULT_COLUMNS, "text", block_bytes=TOKENIZE_BLOCK_BYTES
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        files.write_note(
            spark, path, json.dumps(vars(self), ensure_ascii=False, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``. The lexicon may have been edited by hand."""
        return cls(**files.read_manifest(spark, path))


def _match_clauses(
    grammar: Transducer,
    tokenized: TokenizedTexts,
    roles: np.ndarray,
    word_weights: np.ndarray,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return document indices and their matching clauses, in order. Lines that cannot match are skipped."""
    symbols = roles[tokenized.codes]
    line_ends = np.flatnonzero(symbols == LINE_END)
    is_candidate = np.zeros(len(line_ends), bool)
    is_candidate[
        np.searchsorted(
            line_ends,
            np.flatnonzero(np.isin(roles, (ABUSE, HARM, DOOM))[tokenized.codes]),
        )
    ] = True
    token_idx = np.flatnonzero(np.repeat(is_candidate, np.diff(line_ends, prepend=-1)))
    outputs, arc_weights = grammar.run(symbols[token_idx])

    matches, ends = (
        np.flatnonzero(np.isin(outputs, list(symbol_set)))
        for symbol_set in (MATCH_NAMES, CLAUSE_ENDS)
    )
    weights = (
        np.multiply.reduceat(arc_weights, matches)
        * word_weights[tokenized.codes[token_idx[matches]]]
    )
    clause_idx = np.searchsorted(ends, matches)
    best = np.lexsort((-weights, clause_idx))[np.diff(clause_idx, prepend=-1) > 0]
    first_tokens = token_idx[np.append(0, ends + 1)[clause_idx[best]]]
    last_tokens = token_idx[ends[clause_idx[best]]]
    kinds = [MATCH_NAMES[kind] for kind in outputs[matches[best]].tolist()]
    columns = (
        tokenized.starts[first_tokens],
        tokenized.starts[last_tokens],
        kinds,
        weights[best],
    )
    return tokenized.docs[first_tokens], pa.StructArray.from_arrays(
        columns, _CLAUSE.names
    ).cast(_CLAUSE)


def _build_features(weight: np.ndarray, density: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), density])


def _probabilities(features: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    return (1 + np.tanh((features * coefficients).sum(axis=1) / 2)) / 2


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float]
) -> list[float]:
    """Fit a logistic regression with a Gaussian prior, using Newton steps clipped to unit norm."""
    coefficients = np.array(prior)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _probabilities(features, coefficients)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (probs - labels) + _PRIOR_STRENGTH * (coefficients - prior),
        )
        coefficients -= step / max(np.linalg.norm(step), 1)
        if np.linalg.norm(step) < 1e-9:
            break
    return coefficients.tolist()
