"""Error metrics and descriptive statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DECIMALS = 9


def squared_error(
    label_col: str = "rating", prediction_col: str = "prediction"
) -> Column:
    """Return the squared difference between two columns."""
    return F.pow(F.col(label_col) - F.col(prediction_col), 2)


def rmse(label_col: str = "rating", prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error.

    The result is null if any prediction is null, because skipping the rows that a model can't
    score would overstate its accuracy.
    """
    return F.when(
        F.count(prediction_col) == F.count("*"),
        F.sqrt(F.avg(squared_error(label_col, prediction_col))),
    )


def rating_moments() -> list[Column]:
    """Return the aggregates ``n``, ``total`` and ``squares``. Sums of half-star ratings are exact in any order."""
    return [
        F.expr("count(*) AS n"),
        F.expr("sum(rating) AS total"),
        F.expr("sum(rating * rating) AS squares"),
    ]


def merged_moments() -> list[Column]:
    """Return aggregates that roll ``rating_moments`` up to a coarser grouping key."""
    return [F.sum(name).alias(name) for name in ("n", "total", "squares")]


def mean_rating() -> Column:
    """Compute the mean from ``rating_moments``. Equal fractions give equal doubles, so exact ties are preserved."""
    return F.expr("total / n")


def standard_error() -> Column:
    """Compute the standard error of the mean from ``rating_moments``; null for a single rating."""
    return F.expr(
        "if(n > 1, sqrt(greatest(n * squares - total * total, 0D) / (n - 1)) / n, NULL)"
    )


def regularized_effect(mu: Column | float | None, reg_param: float | None) -> Column:
    """Compute a group's mean deviation from ``mu``, shrunk toward 0 by ``reg_param`` pseudo-observations."""
    n = F.col("n")
    return (F.col("total") - n * F.lit(mu).cast("double")) / (
        n + F.lit(reg_param).cast("double")
    )


def desc_rounded(score: Column | str) -> Column:
    """Return a descending sort order, rounded so that scores differing only by floating-point error are tied."""
    return F.round(score, TIE_DECIMALS).desc()
