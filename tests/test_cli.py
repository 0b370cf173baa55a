"""The command line: check exit codes and a build's printed manifest."""

import os
import subprocess
import sys

from film_fixture import write_dumps

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "reelgraph", *args], capture_output=True, text=True,
                          env=env, timeout=600)


def test_check_and_build(tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    write_dumps(str(good))
    assert run("check", str(good)).returncode == 0
    built = run("build", str(good), str(tmp_path / "out"))
    assert built.returncode == 0
    lines = built.stdout.strip().splitlines()
    assert lines[0].split("\t")[0] == "Genre" and lines[-1].startswith("--array-delimiter |")

    bad = tmp_path / "bad"
    bad.mkdir()
    write_dumps(str(bad))
    # A made-up malformed year planted in the titles dump.
    path = bad / "title.basics.tsv"
    path.write_text(path.read_text().replace("\t1894\t", "\t18x4\t"))
    checked = run("check", str(bad))
    assert checked.returncode == 1
    assert "title_basics\ttyped:startYear\t4\t1" in checked.stdout
