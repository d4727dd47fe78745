from pathlib import Path

import pytest

from halfstar.operators.effects import EffectModel
from halfstar.operators.reports import REPORT_METRICS
from halfstar.plans import models, study, study_sql
from halfstar.sources.tables import read_table
from halfstar.sources.text import fingerprint_lines
from tests import made_up
from tests.checking import assert_tables_equal, run_sql, session_settings


class SimulatedInterruption(Exception):
    pass


def stop(*_):
    raise SimulatedInterruption


def get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_study_resumes_after_interruption_and_recomputes_on_new_input(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(study, "deliver_final_model", stop)
        study.rating_study_end_to_end(spark, awkward_dir, str(output_dir))
    interrupted_mtimes = get_data_file_mtimes(output_dir)
    assert any("tuning_curves" in str(path) for path in interrupted_mtimes)

    results_df = study.rating_study_end_to_end(spark, awkward_dir, str(output_dir))
    completed_mtimes = get_data_file_mtimes(output_dir)
    assert_tables_equal(
        results_df, run_sql(awkward_dir, study_sql.RATING_STUDY_END_TO_END)
    )
    assert interrupted_mtimes.items() < completed_mtimes.items()

    final_score = read_table(spark, output_dir, "final_score").first()
    assert final_score.meets_target == (final_score.rmse < 0.8649)
    assert EffectModel.load(spark, f"{output_dir}/model").lam == final_score.lam
    assert {path.stem for path in (output_dir / "reports").iterdir()} == set(
        REPORT_METRICS
    )

    downstream_result = models.model_genres(
        spark, f"{output_dir}/dataset", split_dir=f"{output_dir}/split"
    ).first()
    assert downstream_result.rmse == pytest.approx(
        results_df.filter("step = 4").first().rmse
    )

    study.rating_study_end_to_end(spark, awkward_dir, str(output_dir))
    assert get_data_file_mtimes(output_dir) == completed_mtimes

    other_dir = made_up.write_folder(
        tmp_path / "other",
        rating_lines=made_up.make_edge_case_tables()["rating_lines"][:700],
    )
    other_results_df = study.rating_study_end_to_end(spark, other_dir, str(output_dir))
    assert_tables_equal(
        other_results_df, run_sql(other_dir, study_sql.RATING_STUDY_END_TO_END)
    )


def test_text_fingerprint_depends_on_content_and_order_without_materializing(
    spark, tmp_path
):
    lines = [f"line {i % 70}" for i in range(300)]
    (tmp_path / "a.txt").write_text("\n".join(lines))
    (tmp_path / "b.txt").write_text("\n".join([lines[1], lines[0], *lines[2:]]))
    made_up.write_folder(tmp_path, rating_lines=made_up.add_row_ids(zip(lines)))
    scratch_mtimes = get_data_file_mtimes(Path(spark.conf.get("spark.checkpoint.dir")))

    digest = fingerprint_lines(spark, tmp_path / "rating_lines.parquet")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (
            fingerprint_lines(spark, tmp_path / "a.txt")
            == digest
            != fingerprint_lines(spark, tmp_path / "b.txt")
        )
    assert (
        get_data_file_mtimes(Path(spark.conf.get("spark.checkpoint.dir")))
        == scratch_mtimes
    )
