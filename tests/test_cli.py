import os

from radlens.__main__ import main
from radlens.plans.catalogue import JOBS


def test_cli_lists_and_runs_a_job(spark, data_root, workdir, capsys):
    assert main(["--list"]) == 0
    assert "patient_timeline" in capsys.readouterr().out
    out = os.path.join(workdir, "volume")
    assert main(["study_volume", "--source", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_catalogue_names_callables():
    assert len(JOBS) >= 90 and all(callable(f) for f in JOBS.values())
