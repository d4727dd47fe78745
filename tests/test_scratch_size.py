from pathlib import Path
from urllib.parse import urlparse

from halfstar.sources.scratch import materialize
from tests.checking import assert_tables_equal


def test_materialized_ratings_use_under_five_bytes_per_row(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id div 9 AS user_id",
        "pmod(xxhash64(id), 50000) AS movie_id",
        "(1 + pmod(hash(id), 10)) / 2 AS rating",
    )
    materialized_df = materialize(df)
    assert_tables_equal(materialized_df, df)
    assert (
        sum(
            Path(urlparse(uri).path).stat().st_size
            for uri in materialized_df.inputFiles()
        )
        < 5 * 50_000
    )
