"""Test that a packed join returns the same rows as a plain join while shuffling far fewer bytes."""

import pytest

from halfstar.operators.lookup import Lookup
from tests.checking import assert_tables_equal, get_physical_plan, shuffled_bytes

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("n_listed", [0, 2, 120])
def test_matches_plain_join_with_hot_null_missing_and_duplicate_keys(
    spark, how, n_listed
):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN (id % 110 - 50) * 150000000000000000 END AS key"
    df = spark.range(3000).selectExpr(
        "id", key_expr, "int(id % 5) AS block", "date_from_unix_date(int(id)) AS day"
    )
    lookup_df = spark.range(n_listed).selectExpr(
        "nullif(id % 100 - 50, 1) * 150000000000000000 AS key",
        "nullif(string(id), '7') AS name",
        "array(id) AS ids",
    )
    joined = Lookup.of(lookup_df, "key").attach(df, how, packed=True)
    expected = df.join(lookup_df, "key", how).select(joined.columns)
    assert (
        "MapInArrow" in get_physical_plan(joined) and joined.dtypes == expected.dtypes
    )
    assert sorted(joined.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_shuffles_under_half_the_bytes_of_plain_join(spark):
    df = spark.range(200_000).selectExpr(
        "id div 9 AS key", "pmod(hash(id), 300) AS level", "1L AS n"
    )
    lookup = Lookup.of(
        spark.range(20_000).selectExpr("id AS key", "sin(id) AS value"), "key"
    )
    plain_df = lookup.attach(df)
    packed_df = lookup.attach(df, packed=True)
    with shuffled_bytes(spark) as plain_bytes:
        expected = plain_df.toArrow()
    with shuffled_bytes(spark) as packed_bytes:
        assert_tables_equal(packed_df, expected)
    assert 0 < 2 * sum(packed_bytes) < sum(plain_bytes)
