import pytest

from halfstar.cli import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    main(["top_movies", awkward_dir, "--k", "3", "--result", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


@pytest.mark.usefixtures("spark")
def test_streaming_job_accepts_files_per_batch_and_prints_result(awkward_dir, capsys):
    main(["stream_weekly_mean", awkward_dir, "--files-per-batch", "1"])
    assert "2020-08-09" in capsys.readouterr().out
