from pathlib import Path
from urllib.parse import urlparse

from halfstar.operators.splits import Split


def test_stored_split_uses_under_six_bytes_per_rating(spark):
    ratings_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS rating_id",
        "id div 9 + 1099511627776 AS user_id",
        "if(id = 5, -9223372036854775807, pmod(xxhash64(id), 5000)) AS movie_id",
        "(1 + pmod(hash(id), 10)) / 2 AS rating",
        "1500000000 + 20 * id AS ts",
        "if(id % 5 = 0, 'test', 'train') AS side",
    )
    stored_df = Split.store(ratings_df).rows
    assert sorted(stored_df.collect()) == ratings_df.collect()
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in stored_df.inputFiles())
        < 6 * 50_000
    )
