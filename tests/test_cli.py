"""Tests for the command-line interface, using synthetic order lines."""

import subprocess
import sys
from pathlib import Path

import pytest

import orderloom
from orderloom.cli import build_parser, run
from orderloom.errors import ConfigurationError
from orderloom.jobs.alignment import split_user_overlap
from orderloom.registry import discover_jobs
from tests.support import assert_matches_sql, read_text_lines

REPO_ROOT = Path(orderloom.__file__).parents[1]


def test_job_runs_on_text_files_in_subprocess(tmp_path):
    (tmp_path / "orders.csv").write_text('u,"A",20180101\nu,B,20180601\nv,A,20180101\n')
    (tmp_path / "catalogue.csv").write_text("A,first\nB,second\n")
    command = f"""
        orders_to_aligned_split --output {tmp_path}/out --conf spark.master=local[1]
        --input order_lines={tmp_path}/orders.csv --input catalog_lines={tmp_path}/catalogue.csv
        --cut-date 2018-03-01 --user-field 0 --product-field 1 --date-field 2
    """
    args = [sys.executable, "-m", "orderloom", *command.split()]
    subprocess.run(args, cwd=REPO_ROOT, check=True, timeout=300)
    assert read_text_lines(tmp_path / "out" / "split" / "side=train") == [
        "u,A,20180101"
    ]
    assert read_text_lines(tmp_path / "out" / "split" / "side=test") == ["u,B,20180601"]


def test_report_result_is_written_to_parquet(spark, odd_data, tmp_path):
    command = ["split_user_overlap", "--data", odd_data, "--output", str(tmp_path)]
    run(spark, build_parser().parse_args(command))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), split_user_overlap, odd_data
    )


def test_rejects_input_inside_output_directory(spark, tmp_path):
    command = f"train_without_excluded --input train_rows={tmp_path}/train --output {tmp_path}/"
    with pytest.raises(ConfigurationError, match="train_rows lies inside"):
        run(spark, build_parser().parse_args(command.split()))


@pytest.mark.parametrize("wrong", ["--input orders=x", "--input train_rows", "--k 1"])
def test_rejects_invalid_arguments(wrong):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["catalog_orders", "--output", "anywhere", *wrong.split()]
        )


def test_every_job_has_help_text_and_is_listed_in_readme(capsys):
    parser = build_parser()
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
        assert name in parser.format_help() and f"`{name}`" in readme
