import pytest

from halfstar.llm import queries, queries_sql
from halfstar.llm.__main__ import main
from tests.checking import assert_tables_equal, run_sql

QUERIES_WITH_SQL = [
    name for name in queries.__all__ if hasattr(queries_sql, name.upper())
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reports_match_their_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_tables_equal(
        getattr(queries, name)(spark, data_dir),
        run_sql(data_dir, getattr(queries_sql, name.upper())),
    )


@pytest.mark.parametrize("name", queries.__all__)
def test_empty_input_returns_empty_report(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


def test_reports_run_from_the_command_line(spark, awkward_corpus, tmp_path):
    main(
        [
            "line_dedup_report",
            awkward_corpus,
            "--min-docs",
            "99",
            "--result",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).selectExpr(
        "sum(n_dropped)"
    ).first() == (0,)
