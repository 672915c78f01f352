"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os

from pitlane.__main__ import main


def test_runs_a_job(spark, data_root, capsys):
    assert main(["race_winners", os.path.join(data_root, "sf0.001"), "--show", "2"]) == 0
    assert "driver_id" in capsys.readouterr().out
