import os
from pathlib import Path

import pytest

from halfstar.plans.preparation import development_split
from halfstar.session import build_session
from tests import made_up
from tests.checking import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data.")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_split(spark, awkward_dir, tmp_path_factory):
    split_dir = str(tmp_path_factory.mktemp("split"))
    development_split(spark, awkward_dir, split_dir)
    return split_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame for the named input table from tuples."""
    return lambda name, rows: spark.createDataFrame(made_up.table(name, rows))


@pytest.fixture(scope="session")
def tastes(spark, tmp_path_factory):
    """Write and split ratings with synthetic preferences, single-movie users and an all-null row; return both paths."""
    rows = (
        made_up.make_synthetic_ratings(200, 80, 0.5)
        + [(2**50 + user, 1, 3.0, 0) for user in range(30)] * 2
        + [(None,) * 4]
    )
    base_dir = tmp_path_factory.mktemp("tastes")
    data_dir = made_up.write_folder(
        base_dir / "data", ratings=made_up.add_row_ids(rows)
    )
    development_split(spark, data_dir, str(base_dir / "split"))
    return {"data_dir": data_dir, "split_dir": str(base_dir / "split")}


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory):
    """Write a skewed dataset of 3000 ratings by 300 users, with 80% of the ratings on eight popular movies."""
    pairs = (
        (index // 10, index % 10 if index % 5 else 10 + index // 5)
        for index in range(3000)
    )
    ratings = [
        (user, movie, 1.0 + (user + user // 3 * movie) % 5, user % 4 * made_up.WEEK)
        for user, movie in pairs
    ]
    movies = [
        (movie, None, ["Heist|Road", "Ghost", None][movie % 3])
        for movie in range(2, 600)
    ]
    return made_up.write_folder(
        tmp_path_factory.mktemp("skewed"),
        ratings=made_up.add_row_ids(ratings),
        movies=movies,
    )
