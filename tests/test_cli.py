"""The command line runs a refresh and an audit of a branch."""

import os

from keelson.__main__ import main


def test_refresh_then_audit_a_branch(spark, sf_dir, work_dir, capsys):
    root = os.path.join(work_dir, "lake")
    args = ["--inputs", sf_dir, "--root", root, "--repo", "r", "--branch", "cli"]
    assert main(["refresh", *args]) == 0
    out = capsys.readouterr().out
    assert "trip_fact ok" in out and "zone_dim ok" in out
    assert main(["audit", *args]) == 0
    out = capsys.readouterr().out.split("\n")
    assert "zone_dim failed" in out and "rate_code_dim passed" in out
    assert main(["load", "zone_dim", "--inputs", sf_dir, "--root", root]) == 0
