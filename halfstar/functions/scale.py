"""The half-star rating scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_STEP = 0.5
RATING_LEVELS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def on_scale() -> Column:
    """Check that ``rating`` is one of the ten levels. Returns false for NaN and null for null."""
    return F.col("rating").isin(*RATING_LEVELS)


def is_valid() -> Column:
    """Check that a row has a user id, a movie id, a timestamp and a rating on the scale. Never returns null."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in ("user_id", "movie_id", "rating", "ts")
    )
    return F.expr(not_null_sql) & on_scale()


def half_steps() -> Column:
    """Convert a valid ``rating`` to an integer from 1 to 10, which is faster to group by than a double."""
    return F.expr("int(rating * 2)")


def level_counts(where: str = "true") -> Column:
    """Aggregate the rows matching ``where`` into an array of counts, one for each of ``RATING_LEVELS``."""
    counts = (f"count_if(rating = {level}D AND {where})" for level in RATING_LEVELS)
    return F.expr(f"array({', '.join(counts)})")


def bin_number(value_col: str, width: float = RATING_STEP) -> Column:
    """Return the value's bin index k, where bin k is centred on ``k * width`` and closed on the right."""
    return F.ceil(F.col(value_col) / width - 0.5)
