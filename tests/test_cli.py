"""The command line validates periods first and runs jobs and queries end to end."""

import os
import tempfile

import pytest

from vitrine.jobs import cli


def test_bad_period_stops_before_any_work(capsys):
    with pytest.raises(SystemExit):
        cli.main(["completion", "--period", "31-02-2026", "--source", "x", "--history", "y"])
    assert "not a calendar date" in capsys.readouterr().err


def test_completion_job_and_query_runner(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    history = os.path.join(out, "history")
    source = os.path.join(sf0001, "listing_extract.parquet")
    assert cli.main(["completion", "--period", "1-3-2026", "--source", source,
                     "--history", history]) == 0
    assert cli.main(["completion", "--period", "01-03-2026", "--source", source,
                     "--history", history, "--replace"]) == 0
    rows = spark.read.parquet(history).count()
    assert rows == spark.read.parquet(source).where("shop_id IS NOT NULL").count()
    target = os.path.join(out, "kpis")
    assert cli.main(["run", "vitrine.plans.report:run_period_kpis", "--tables", sf0001,
                     "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(Exception):
        cli.main(["run", "vitrine.plans.report:run_period_kpis", "--tables", sf0001,
                  "--out", target])
    assert cli.main(["run", "vitrine.plans.report:run_period_kpis", "--tables", sf0001,
                     "--out", target, "--overwrite"]) == 0
    with pytest.raises(SystemExit):
        cli.main(["run", "os:system", "--tables", sf0001, "--out", target])
