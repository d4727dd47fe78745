"""Single-machine reference implementations of the operators, for results that can't be expressed in SQL."""

from __future__ import annotations

import pandas as pd

from halfstar.plans.inputs_sql import BASELINE_ON_ALL
from tests.checking import run_sql


def residual_rows(data_dir: str) -> pd.DataFrame:
    """Return the valid ratings with ``genres``, ``week``, ``year``, ``mu`` and the baseline's ``residual``."""
    return run_sql(data_dir, f"WITH {BASELINE_ON_ALL} FROM left_2").to_pandas()


def residual_matrix(data_dir: str) -> pd.DataFrame:
    """Return the user-by-movie matrix of mean residuals, with 0 where there is no rating."""
    return residual_rows(data_dir).pivot_table(
        "residual", "user_id", "movie_id", fill_value=0.0
    )


def genre_indicators(df: pd.DataFrame) -> pd.DataFrame:
    """Multi-hot encode ``genres`` into one 0/1 column per genre."""
    genre_sets = [
        {name.strip(" ") for name in (genres or "").split("|")} - {""}
        for genres in df.genres
    ]
    return pd.DataFrame(
        [dict.fromkeys(genre_set, 1.0) for genre_set in genre_sets], index=df.index
    ).fillna(0.0)


def rmse(df: pd.DataFrame, prediction_column: str) -> float:
    """Return the root mean squared error of a prediction column against ``rating``."""
    return ((df.rating - df[prediction_column]) ** 2).mean(skipna=False) ** 0.5
