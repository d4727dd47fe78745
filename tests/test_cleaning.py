import pytest

from halfstar.plans.preparation import clean_catalogue
from halfstar.sources.tables import read_table
from tests import made_up
from tests.checking import rows_of

# Synthetic movies by id: the raw (title, genres) and the expected (canonical id, name, year, genres).
CLEANING_CASES = {
    1: (
        (" Café \t Noir\t(1999) \t", "Road| HEIST ||road\t"),
        (1, "Caf\xe9 Noir", 1999, "heist|road"),
    ),
    2: (
        ("CAF\xc9 NOIR(1999)", "Féerie|F\xc9ERIE|🎬|Ｚ|a  b"),
        (1, "CAF\xc9 NOIR", 1999, "a b|f\xe9erie|ｚ|🎬"),
    ),
    3: (("Caf\xe9 Noir (2000)", "| |"), (3, "Caf\xe9 Noir", 2000, None)),
    4: (("Undated", None), (4, "Undated", None, None)),
    5: (("Undated", ""), (5, "Undated", None, None)),
    6: ((" (0042)", None), (6, None, 42, None)),
    7: (("(0042)", None), (7, None, 42, None)),
    8: ((None, None), (8, None, None, None)),
    9: (("A (1999)\n", None), (9, "A (1999)\n", None, None)),
    10: (("A (１９９９)", None), (10, "A (１９９９)", None, None)),
    11: (("A\xa0(1998) (19999)", None), (11, "A\xa0(1998) (19999)", None, None)),
    12: (("ΟΔΟΣ (1960) (1970)", "İ"), (12, "ΟΔΟΣ (1960)", 1970, "i̇")),
    13: (("οδος (1960) (1970)", None), (12, "οδος (1960)", 1970, None)),
}


@pytest.mark.usefixtures("no_broadcasts")
def test_deduplicates_movies_and_remaps_ratings_to_canonical_ids(spark, tmp_path):
    rating_rows = [
        (1, 1, 4.0, 0),
        (1, 2, 4.0, 0),
        (None, 2, 99.0, None),
        (1, 3, 1.0, 0),
        (1, None, 2.0, 0),
        (1, 77, 2.0, 0),
    ]
    ratings = made_up.add_row_ids(rating_rows + [(5, 13, 3.0, 0)] * 20)
    movies = [(movie, *raw) for movie, (raw, _) in CLEANING_CASES.items()]
    actual = clean_catalogue(
        spark,
        made_up.write_folder(tmp_path / "in", ratings=ratings, movies=movies),
        str(tmp_path),
    )

    expected = [(movie, *cleaned) for movie, (_, cleaned) in CLEANING_CASES.items()]
    assert rows_of(actual) == [
        (*row, {1: 3, 3: 1, 12: 20}.get(row[1], 0)) for row in expected
    ]
    assert rows_of(read_table(spark, tmp_path, "movie_id_map")) == [
        row[:2] for row in expected
    ]
    assert rows_of(read_table(spark, tmp_path, "cleaned_movies")) == [
        row[1:] for row in expected if row[0] == row[1]
    ]
    remapped = [
        (rating_id, user, {2: 1, 13: 12}.get(movie, movie), *rest)
        for rating_id, user, movie, *rest in ratings
    ]
    assert rows_of(read_table(spark, tmp_path, "merged_ratings")) == remapped
