"""Running jobs with parameters from the command line."""

import pytest

from thematic import jobs
from thematic.__main__ import main


def test_parameters_reach_the_job(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path / "points")
    main(["concept_lookup", folder, out, "--set", 'names=["no such theme", "no such theme"]'])
    got = spark.read.parquet(out)
    expected = jobs.concept_lookup(spark, folder, names=["no such theme", "no such theme"])
    assert sorted(got.collect()) == sorted(expected.collect()) and got.count() > 0


def test_unknown_parameters_are_refused(capsys):
    with pytest.raises(SystemExit):
        main(["build_price_index", "landed", "out", "--set", "begin=2021-01-01"])
    assert "start, end" in capsys.readouterr().err
