import pytest

from carteira.__main__ import main, resolve
from carteira.jobs import history


def test_resolve():
    assert resolve("history.snapshot_delta") is history.snapshot_delta
    with pytest.raises(SystemExit):
        resolve("history._private")
    with pytest.raises(SystemExit):
        resolve("os.system")


def test_run_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "delta")
    main(["history.snapshot_delta", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == history.snapshot_delta(spark, sf0001).count()
