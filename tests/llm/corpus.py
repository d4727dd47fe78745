"""Small test corpora. All texts are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\x0b\x0c\r\n\n ",
    "one",
    "One two",
    "one TWO three",
    "it's they'll I'D 're ''s 12 345,6  x   y \n\n z\n",
    "Ä ä İ ß ΣΑΣ é ́x 漢字 🎬🎬 ４２",
    "no break line\x85next\x1cunit　wide \x00 zero﻿",
    "<|endoftext|> a<|startoftext|>b #*$%&|<>",
    "a" * 3000,
    "ha " * 700,
]

# Names that collide with the operators' internal columns, plus some that require quoting.
COLLIDING_COLUMNS = (
    *(
        "doc",
        "doc_key",
        "text_key",
        "key",
        "salt",
        "digest",
        "count",
        "first",
        "root",
        "rank",
        "number",
        "lost",
    ),
    *("positions", "is_first", "_piece", "data", "hash", "a.b", "with `ticks`"),
)


def generate_text(n_words: int, seed: int, line_words: int = 12) -> str:
    """Generate lines of synthetic words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tra",
        "vé",
        "zo",
        "pri",
        "an",
        "ül",
        "do",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def table(rows: Iterable[Sequence]) -> pa.Table:
    """Build the ``documents`` Arrow table from ``(doc_id, text[, source])`` tuples."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    records = [
        (
            doc_id,
            text,
            None,
            source[0] if source else "site",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_struct_array(
        pa.array(records, pa.struct({**column_types, "n_chars": pa.int64()}))
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame from ``table(rows)``, adding ``COLLIDING_COLUMNS`` and ``extra_columns``."""
    return add_colliding_columns(
        spark.createDataFrame(table(rows)).repartition(3), *extra_columns
    )


def add_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def collect_and_check_columns(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that ``COLLIDING_COLUMNS`` are unchanged and column names are unique."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def make_edge_case_rows() -> list[tuple]:
    """Build rows with unique IDs: edge cases, exact and near duplicates, shared lines and passages, and a long text."""
    banner = "Accept all cookies to go on reading this invented page"
    passage = generate_text(90, 1000)
    texts = [*EDGE_CASE_TEXTS, None, "", generate_text(30_000, 1001)]
    texts += [generate_text(40 + 7 * seed, seed) for seed in range(20)]
    texts += [generate_text(150, 1002)] * 7 + [
        f"{generate_text(600, 1003)} end{index}" for index in range(4)
    ]
    texts += [
        f"{generate_text(70, 100 + seed)}\n {banner.upper() if seed % 2 else banner}\t\n{banner}"
        for seed in range(21)
    ]
    texts += [
        f"{generate_text(seed + 1, 200 + seed)} {passage} {generate_text(30, 300 + seed)}"
        for seed in range(6)
    ]
    return [
        ((index - 30) * 2**40, text, (None, "hot", "hot")[index % 3])
        for index, text in enumerate(texts)
    ]
