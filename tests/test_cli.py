"""The command line as a user runs it: exit status and written folders."""

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def run_cli(*args):
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    return subprocess.run(
        [sys.executable, "-m", "linkmass", *args], env=env, capture_output=True, text=True, timeout=600
    )


def test_cli_run_and_existing_output(tmp_path):
    links = tmp_path / "in" / "links" / "d00"
    links.mkdir(parents=True)
    (links / "part-m-00000").write_text("1\t2\n1\t3\n2\t3\n3\t1\n4\t3\n4\t10\n4\t1\n")
    adjacency, scores = tmp_path / "adjacency", tmp_path / "scores"
    done = run_cli(str(tmp_path / "in" / "links"), str(adjacency), str(scores))
    assert done.returncode == 0, done.stderr[-2000:]
    lines = sorted(
        line for p in sorted(scores.glob("part-*")) for line in p.read_text().splitlines()
    )
    assert lines == sorted(
        ["1\t0.02130401900318495084", "10\t0.00532600475079623771", "2\t0.00798900712619435656",
         "3\t0.02929302612937930740", "4\t0"]
    )
    again = run_cli(str(tmp_path / "in" / "links"), str(adjacency), str(tmp_path / "other"))
    assert again.returncode != 0
    assert not (tmp_path / "other").exists()
