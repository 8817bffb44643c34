"""Closing a month: one result however often the close is stopped and run again."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from vitrine.jobs import monthly_close
from vitrine.jobs.monthly_close import SNAPSHOT_STEPS, close_month
from vitrine.jobs.snapshot_jobs import read_history
from vitrine.sources.tables import read_table

PERIOD = "1-3-2026"


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def source(sf0001, tmp_path_factory):
    """A copy of the source tables that a test may change."""
    return shutil.copytree(sf0001, tmp_path_factory.mktemp("close") / "tables")


@pytest.fixture
def close(spark, source, tmp_path):
    for _, _, name, _, column in SNAPSHOT_STEPS:
        read_table(spark, str(source), name).write.partitionBy(column).parquet(f"{tmp_path}/{name}")

    def run():
        report = close_month(spark, str(source), str(tmp_path), f"{tmp_path}/out", PERIOD)
        return rows_of(report), [rows_of(read_history(spark, f"{tmp_path}/{name}", ddl)) for _, _, name, ddl, _ in SNAPSHOT_STEPS]

    return run


def count_jobs(monkeypatch, fails_at=None):
    """Record which snapshot jobs run; the one at ``fails_at`` stops after its write."""
    ran = []

    def wrapped(at, job):
        def run(*args):
            ran.append(at)
            rows = job(*args)
            if at == fails_at:
                raise RuntimeError("stopped")
            return rows
        return run

    monkeypatch.setattr(monthly_close, "SNAPSHOT_STEPS", [
        (wrapped(at, job), *rest) for at, (job, *rest) in enumerate(SNAPSHOT_STEPS)])
    return ran


def test_stopped_after_any_step(spark, close, source, tmp_path, monkeypatch):
    once = close()
    assert once[0] and close() == once
    others = read_table(spark, str(source), "liaison_history").where(F.col("date") != F.lit("2026-03-01")).count()
    assert len(once[1][2]) == others + read_table(spark, str(source), "liaison_extract").where("franchise_id is not null").count()

    for at in range(3):
        with monkeypatch.context() as patch:
            count_jobs(patch, fails_at=at)
            with pytest.raises(RuntimeError):
                close()
        with monkeypatch.context() as patch:
            ran = count_jobs(patch)
            assert close() == once
            assert ran == list(range(at, 3))  # finished steps aren't repeated
    with monkeypatch.context() as patch:
        patch.setattr(monthly_close, "franchise_period_kpis", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            close()
        patch.undo()
        ran = count_jobs(patch)
        assert close() == once and ran == []


def test_starts_anew_when_something_changed(spark, close, source, tmp_path, monkeypatch):
    once = close()
    with monkeypatch.context() as patch:
        count_jobs(patch, fails_at=1)
        with pytest.raises(RuntimeError):
            close()
    read_table(spark, str(source), "completion_history").limit(3).withColumn(
        "period", F.lit("2026-03-01").cast("date")).write.mode("append").partitionBy("period").parquet(
        f"{tmp_path}/completion_history")  # someone else writes to the period meanwhile
    assert close() == once

    with monkeypatch.context() as patch:
        count_jobs(patch, fails_at=2)
        with pytest.raises(RuntimeError):
            close()
        os.utime(source / "listing_extract.parquet")  # a new extract arrives
        patch.undo()
        ran = count_jobs(patch)
        assert close() == once and ran == [0, 1, 2]


def test_bad_period_writes_nothing(spark, sf0001, tmp_path):
    with pytest.raises(ValueError):
        close_month(spark, sf0001, str(tmp_path), str(tmp_path), "31-2-2026")
    assert not os.listdir(tmp_path)
