"""Quality classifier: a small convolutional network over raw bytes, implemented in NumPy.

Each text is split into overlapping chunks. Convolution, max pooling and a hidden layer produce one logit
per chunk, and the sigmoid of the mean logit is the document's probability. Training also uses every chunk
of each example. Examples stay on the executors, which sum their gradients; only weights and summed
gradients are exchanged with the driver.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import map_texts, iter_text_blocks
from halfstar.llm.examples import labelled_sample
from halfstar.llm.frames import TEXT_SETTINGS, materialize_lookup, utf8
from halfstar.session import defaults
from halfstar.sources import files
from halfstar.sources.scratch import discard

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
# Padding symbol for texts shorter than one chunk.
PADDING = 256

_FILTER_BYTES = 5
_POSITIONS = np.arange(CHUNK_BYTES - _FILTER_BYTES + 1, dtype=np.uint8)[:, None, None]
_N_FILTERS = 32
_N_HIDDEN = 32
_CHUNKS_PER_BATCH = 16
_BATCH_DOCS = 256
# One rate per layer. Chunks that activate no hidden unit are scored by the output bias alone, so it needs larger steps.
_LEARNING_RATES = (0.03, 0.03, 0.03, 0.03, 0.3)
# Adam's beta1 and beta2 are lower than usual because training takes only a few large steps.
_MEAN_DECAY, _SQUARE_DECAY = 0.7, 0.9


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of the byte-level CNN. ``filters`` is indexed by kernel offset, input symbol and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1 from each full text independently. Null or empty text is all padding."""
        return map_texts(self._score, "double", text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a single JSON file."""
        files.write_note(
            spark,
            path,
            json.dumps(
                {name: weights.tolist() for name, weights in vars(self).items()}
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteNetwork:
        """Load a network written by ``save``."""
        payload = files.read_text_file(spark, path)
        if payload is None:
            raise FileNotFoundError(path)
        return cls(
            **{
                name: np.array(weights, np.float32)
                for name, weights in json.loads(payload).items()
            }
        )

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the log loss, summed over a batch of full texts."""
        windows, starts, n_chunks = _chunk_texts(texts)
        pooled = np.empty((len(starts), self.filters.shape[2]), self.filters.dtype)
        argmax = np.empty(pooled.shape, np.uint8)
        for batch, feature_maps in self._responses(windows, starts):
            pooled[batch] = feature_maps.max(axis=0)
            argmax[batch] = ((feature_maps == pooled[batch]) * _POSITIONS).max(axis=0)
        activations, logits = self._head(pooled)

        d_output = np.repeat(
            (_probabilities(logits, n_chunks) - labels) / n_chunks, n_chunks
        )
        d_hidden = np.outer(d_output, self.output) * (activations > 0)
        d_pooled = d_hidden @ self.hidden.T
        d_filters = np.zeros(self.filters.shape)
        for offset, table in enumerate(d_filters):
            flat_indices = windows[starts[:, None], argmax + offset] * table.shape[
                1
            ] + np.arange(table.shape[1])
            table.flat = np.bincount(flat_indices.ravel(), d_pooled.ravel(), table.size)
        return ByteNetwork(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_output @ activations,
            d_output.sum(keepdims=True),
        )

    def _responses(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batch slices and feature maps (position, chunk, filter). Convolving one-hot bytes sums table rows."""
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            symbols = np.ascontiguousarray(windows[starts[batch]].T, np.intp)
            feature_maps = self.filters[0].take(symbols[: len(_POSITIONS)], axis=0)
            for offset, table in enumerate(self.filters[1:], 1):
                feature_maps += table.take(
                    symbols[offset : offset + len(_POSITIONS)], axis=0
                )
            yield batch, feature_maps

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0
        )
        return activations, activations @ self.output + self.output_bias

    def _score(self, texts: pa.Array) -> pa.Array:
        windows, starts, n_chunks = _chunk_texts(texts)
        logits = np.empty(len(starts))
        for batch, feature_maps in self._responses(windows, starts):
            _, logits[batch] = self._head(feature_maps.max(axis=0))
        return pa.array(_probabilities(logits, n_chunks))


def fit_network(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = 8000,
    epochs: int = 2,
    min_steps: int = 60,
    n_partitions: int = 8,
    seed: int = 1,
) -> ByteNetwork:
    """Train a binary classifier on the full text of a ``labelled_sample`` of at most ``max_examples`` documents.

    Examples are reshuffled into mini-batches every epoch, and extra epochs are run if needed to reach ``min_steps``.
    Each batch's gradient is summed across ``n_partitions`` partitions. With no examples, every score is 0.5.
    """
    sample = (
        labelled_sample(docs, labels, label_column, max_examples, seed)
        .withColumn("data", utf8("text"))
        .drop("text")
    )
    stored = materialize_lookup(sample, n_ones=F.count_if(F.col("label") == 1))
    network = _init_network(
        stored.measures["n_ones"], stored.n_rows, np.random.default_rng(seed)
    )
    n_batches = math.ceil(stored.n_rows / _BATCH_DOCS)
    schedule = list(
        itertools.product(
            range(max(epochs, math.ceil(min_steps / max(n_batches, 1)))),
            range(n_batches),
        )
    )
    optimizer = _Adam(network, len(schedule))
    examples = stored.table.repartition(n_partitions).persist()
    try:
        for epoch, batch_idx in schedule:
            batch = examples.filter(
                f"pmod(xxhash64({seed}, {epoch}, doc_id, label), {n_batches}) = {batch_idx}"
            )
            optimizer.step(_sum_gradients(network, batch) * n_batches / stored.n_rows)
    finally:
        examples.unpersist()
    discard(stored.table)
    return network


def _sum_gradients(network: ByteNetwork, examples: DataFrame) -> np.ndarray:
    """Return the flattened gradient summed over all examples. Each partition sends one partial sum to the driver."""
    n_weights = len(_flatten_weights(network))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_weights)
        for batch in batches:
            for block in iter_text_blocks(batch["data"]):
                total += _flatten_weights(
                    network.gradients(
                        batch["data"][block], batch["label"][block].to_numpy()
                    )
                )
        yield pa.record_batch({"total": [total.tobytes()]})

    with defaults(examples.sparkSession, TEXT_SETTINGS):
        return sum(
            np.frombuffer(total)
            for (total,) in examples.mapInArrow(sum_partition, "total binary").collect()
        )


class _Adam:
    """In-place Adam optimizer (Kingma and Ba 2015). The learning rate decays linearly to zero over ``n_steps``."""

    def __init__(self, network: ByteNetwork, n_steps: int):
        self._layers = list(vars(network).values())
        self._n_steps = n_steps
        self._n_done = 0
        self._mean, self._square = np.zeros((2, len(_flatten_weights(network))))

    def step(self, gradient: np.ndarray) -> None:
        lr_scale = 1 - self._n_done / self._n_steps
        self._n_done += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient**2 - self._square)
        lr_scale *= np.sqrt(1 - _SQUARE_DECAY**self._n_done) / (
            1 - _MEAN_DECAY**self._n_done
        )
        updates = np.split(
            self._mean / (np.sqrt(self._square) + 1e-8),
            np.cumsum([w.size for w in self._layers]),
        )
        for weights, lr, update in zip(self._layers, _LEARNING_RATES, updates):
            weights -= lr_scale * lr * update.reshape(weights.shape)


def _init_network(
    n_positives: int, n_examples: int, rng: np.random.Generator
) -> ByteNetwork:
    """Initialize a network that predicts the smoothed positive-class prior for every text."""
    layers = (
        rng.normal(0, 0.05, (_FILTER_BYTES, PADDING + 1, _N_FILTERS)),
        rng.normal(0, _N_FILTERS**-0.5, (_N_FILTERS, _N_HIDDEN)),
        np.full(_N_HIDDEN, 0.1),
        np.zeros(_N_HIDDEN),
        np.log([(n_positives + 1) / (n_examples - n_positives + 1)]),
    )
    return ByteNetwork(*(weights.astype(np.float32) for weights in layers))


def _flatten_weights(network: ByteNetwork) -> np.ndarray:
    return np.concatenate([weights.ravel() for weights in vars(network).values()])


def _probabilities(logits: np.ndarray, n_chunks: np.ndarray) -> np.ndarray:
    """Return the sigmoid of each text's mean chunk logit."""
    return np.exp(
        -np.logaddexp(
            0, -np.add.reduceat(logits, np.cumsum(n_chunks) - n_chunks) / n_chunks
        )
    )


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding window view of the padded texts, the chunk start offsets and the chunk count per text.

    The last chunk of each text is shifted back to align with the end of the text.
    """
    texts = texts.to_pylist()
    symbols = np.full(
        sum(max(len(text), CHUNK_BYTES) for text in texts), PADDING, np.int16
    )
    starts, n_chunks, offset = [], [], 0
    for text in texts:
        symbols[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
        last_start = offset + max(len(text) - CHUNK_BYTES, 0)
        chunk_starts = [*range(offset, last_start, CHUNK_STRIDE), last_start]
        starts += chunk_starts
        n_chunks.append(len(chunk_starts))
        offset = last_start + CHUNK_BYTES
    return (
        sliding_window_view(symbols, CHUNK_BYTES),
        np.array(starts),
        np.array(n_chunks),
    )
