"""DataFrame helpers for adding columns to documents and joining results back, avoiding text shuffles where possible."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, parse_bytes
from halfstar.session import defaults
from halfstar.sources.scratch import materialize

# Texts can be arbitrarily long, so cap the Arrow batches sent to Python by bytes as well as by row count.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}
BROADCAST_SETTING = "spark.halfstar.corpus.broadcastLimit"
NULL_ID = -(2**63)
ROW_KEY = ("doc_key", "text_key")


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to shuffle in place of the full text."""
    return F.unhex(F.md5(utf8(text)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that uses it repeatedly, such as for every element of an array."""
    return F.transform(F.array(value), body)[0]


def row_key() -> dict[str, Column]:
    """Return a composite key that sorts documents by id, with a text hash to disambiguate null or duplicate ids."""
    return {
        "doc_key": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)),
        "text_key": F.xxhash64(utf8("text")),
    }


def nest_input_columns(
    docs: DataFrame, output_names: Iterable[str], **columns: Column
) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions, and add ``columns`` alongside it.

    Columns in ``output_names`` are excluded from the struct; ``select("doc.*", ...)`` unpacks it. A ``salt``
    column, hashed from the input's integer columns such as its ids, lets joins spread the rows of a hot key.
    """
    aliased = (column.alias(name) for name, column in columns.items())
    salt = F.xxhash64(
        F.lit(0),
        *(
            _quoted_column(name)
            for name, dtype in docs.dtypes
            if dtype in ("bigint", "int")
        ),
    )
    return docs.select(
        F.struct(*_other_columns(docs, output_names)).alias("doc"),
        salt.alias("salt"),
        *aliased,
    )


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once however many downstream filters and projections use them."""
    return F.inline(F.array(struct))


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same name."""
    return docs.select(
        *_other_columns(docs, docs.select(expand_struct(struct)).columns),
        expand_struct(struct),
    )


def _other_columns(docs: DataFrame, excluded_names: Iterable[str]) -> list[Column]:
    return [_quoted_column(name) for name in docs.drop(*excluded_names).columns]


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory so it is computed only once."""
    with defaults(df.sparkSession, TEXT_SETTINGS):
        return materialize(df)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. It has its own setting because the fallback shuffles full texts."""
    return parse_bytes(spark.conf.get(BROADCAST_SETTING, "32m"))


def materialize_lookup(
    table: DataFrame, *keys: str, null_is_key: bool = False, **metrics: Column
) -> Lookup:
    """Materialize a table with unique keys and compute metrics. Above ``broadcast_limit``, it uses a salted join."""
    spark = table.sparkSession
    with defaults(spark, TEXT_SETTINGS):
        lookup = Lookup.store(table, *keys, null_is_key=null_is_key, **metrics)
    return replace(lookup, broadcast_bytes=broadcast_limit(spark))
