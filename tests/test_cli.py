from __future__ import annotations

import inspect
import os
import subprocess
import sys
from pathlib import Path

import pytest

from layover import cli
from tests.builders import flight_line, read_output_lines, write_files, zip_bytes


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_has_a_subcommand_with_help(name, capsys):
    assert (
        next(iter(inspect.signature(cli.discover_jobs()[name]).parameters)) == "spark"
    )
    with pytest.raises(SystemExit, match="0"):
        cli.main([name.replace("_", "-"), "--help"])
    assert "usage:" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in cli.discover_jobs() if name.replace("_", "-") not in readme
    ] == []


def test_passes_options_to_job_and_shows_result(spark, tmp_path, out, capsys):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": [flight_line(arr_delay=delay) for delay in (5, 15)]}
    )
    cli.main(
        ["--show", "5", "delayed-flights", input_dir, out, "--threshold", "10"], spark
    )
    assert len(read_output_lines(out)) == 1
    assert "delay_tag" in capsys.readouterr().out


def test_parses_schema_option_and_resolves_function_by_name(spark, tmp_path, out):
    left_dir = write_files(tmp_path / "left", {"a.txt": ["1,kept", "1,"]})
    right_dir = write_files(tmp_path / "right", {"b.txt": ["0,x,1"]})
    args = [left_dir, right_dir, out, "operator:truth", "--left-layout", "a:int,b"]
    cli.main(["custom-filter-join-count", *args], spark)
    assert read_output_lines(out) == ["kept\t1"]


def test_runs_predefined_query_by_name(spark, odd_tables, out):
    with pytest.raises(ValueError, match="status_counts"):
        cli.main(["query", "no_such_query", odd_tables, out], spark)
    cli.main(["query", "status_counts", odd_tables, out], spark)
    assert spark.read.parquet(out).count() == 4


def test_python_workers_do_not_require_installed_package(tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"a.zip": zip_bytes([("note.txt", b"hello")])}
    )
    repo_root = str(Path(cli.__file__).parents[1])
    script = f"import sys; sys.path.append({repo_root!r}); from layover.cli import main; main()"
    result = subprocess.run(
        [sys.executable, "-c", script, "--show", "1", "zip-ingest", input_dir, out],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "note.txt" in result.stdout
