from halfstar.plans import models
from halfstar.streaming import monitoring, monitoring_sql
from tests import made_up
from tests.checking import (
    assert_tables_equal,
    run_sql,
    session_settings,
    track_shuffle_rows,
)


def test_backlog_is_matched_once_when_model_tables_are_not_broadcast(spark, tmp_path):
    data_dir = made_up.write_folder(
        tmp_path / "data",
        ratings=made_up.add_row_ids([(1, 1, 3.0, 0), (2, 2, 4.0, 0)]),
        rating_feed=made_up.add_row_ids(
            (user, user % 7, 4.0, 10, 10**7) for user in range(5000)
        ),
        score_requests=made_up.add_row_ids((user, user % 7, 5) for user in range(20)),
    )
    models.fit_effects(spark, data_dir, str(tmp_path))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffle_rows(spark) as shuffle_counts:
        outcomes = monitoring.stream_request_outcomes(
            spark, data_dir, model_dir=f"{tmp_path}/model"
        )
    assert_tables_equal(
        outcomes, run_sql(data_dir, monitoring_sql.STREAM_REQUEST_OUTCOMES)
    )
    # Events are shuffled three times: for deduplication, hot key detection and the join to requests.
    assert sum(shuffle_counts) < 4 * 5000
