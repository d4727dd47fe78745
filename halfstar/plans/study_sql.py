"""DuckDB reference query for the end-to-end study."""

from halfstar.plans.ingest_sql import LOAD_RATING_DATASET
from halfstar.plans.inputs_sql import SIDES
from halfstar.plans.models_sql import LEADERBOARD_FROM_SPLIT

RATING_STUDY_END_TO_END = f"""
WITH rated AS MATERIALIZED (SELECT *, line_no AS rating_id FROM ({LOAD_RATING_DATASET})), {SIDES}
{LEADERBOARD_FROM_SPLIT}"""
