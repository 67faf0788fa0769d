"""Tests for the command-line interface."""

import pytest

from reelrank import cli
from reelrank.sources.tables import read_table


def test_every_job_prints_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.parse_job_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_runs_query_by_name_and_writes_output(
    spark, odd_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["query", "global_priors", odd_dir, "--output-dir", str(tmp_path)])
    assert "mean_rating" in capsys.readouterr().out
    assert read_table(spark, tmp_path, "global_priors").count() == 1
    with pytest.raises(ValueError, match="Unknown query"):
        cli.main(["query", "nothing", odd_dir])
