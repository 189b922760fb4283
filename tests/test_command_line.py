"""Jobs run by name, with results and stored tables where the options say."""

from __future__ import annotations

import pytest

from nftally import __main__ as command


def test_a_maintenance_step_runs_by_name(spark, sf0001, scratch_dir, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    stored, out = f"{scratch_dir}/addresses", f"{scratch_dir}/out"
    command.main(["run", "append_address_details", "--tables", sf0001, "--folder", stored, "--out", out])
    first = spark.read.parquet(out).count()
    command.main(["run", "append_address_details", "--tables", sf0001, "--folder", stored, "--out", f"{out}-again"])
    assert spark.read.parquet(f"{out}-again").count() == first > 0


@pytest.mark.parametrize("options", [["publish_charts", "--out", "x"], ["trades", "--folder", "x"], ["trades"]])
def test_missing_and_needless_folders_are_errors(options):
    with pytest.raises(SystemExit):
        command.main(["run", options[0], "--tables", "t", *options[1:]])
