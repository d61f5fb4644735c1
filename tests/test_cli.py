import pyarrow.parquet as pq
import pytest

from latewing.cli import main
from latewing.sources.stored import read_stored_table
from tests.support import write_files


def test_trains_on_csv_exports_and_scores_history(spark, tiny_dir, tmp_path, capsys):
    files = dict(
        zip(*pq.read_table(f"{tiny_dir}/csv_files.parquet").to_pydict().values())
    )
    csv_dir = write_files(tmp_path / "in", files)
    train_dir = f"{tmp_path}/run"
    score_dir = f"{tmp_path}/later"
    main(
        ["train", "--csv", csv_dir, "--output", train_dir, "--models", "mean", "ridge"]
    )
    assert "ridge" in capsys.readouterr().out

    history_args = ["--history", f"{tiny_dir}/arrivals.parquet"]
    main(
        [
            "score",
            *history_args,
            "--store",
            f"{train_dir}/models",
            "--output",
            score_dir,
            "--cutoff",
            "2023-01-01",
        ]
    )
    assert {
        row.flight_date.year
        for row in read_stored_table(spark, f"{score_dir}/scores").collect()
    } == {2023}


def test_runs_query_by_name(spark, tiny_dir, capsys):
    main(["query", "--name", "key_cardinality", "--data", tiny_dir])
    assert "n_carriers" in capsys.readouterr().out


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["stream-lags", "--feed", "inbox", "--output", "out"])
    assert "--history" in capsys.readouterr().err
