"""Tests for the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_same_rows
from wokflow.cli import JOBS, main
from wokflow.plans.cleaning_sql import TOP_POPULAR_RECIPES
from wokflow.sources.csv_files import read_csv
from wokflow.sources.tables import Inputs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_write_job_requires_output_argument(capsys):
    with pytest.raises(SystemExit):
        main(["build_search_catalog", "--input", "tables"])
    assert "--output" in capsys.readouterr().err


def test_saves_result_and_fails_if_path_exists(spark, tables, out_dir):
    export_path = Inputs(tables.folder).path("recipes_csv")
    command = f"top_popular_recipes --table recipes_csv={export_path} -n 3 --result {out_dir} --format csv".split()
    main(command)
    assert_same_rows(
        read_csv(spark, out_dir),
        tables.sql(f"FROM ({TOP_POPULAR_RECIPES}) WHERE rank <= 3"),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_downstream_job_reads_upstream_output(spark, tables, out_dir, capsys):
    main(["build_search_catalog", "--input", tables.folder, "--output", out_dir])
    capsys.readouterr()
    main(
        f"recommend_for_requests --input {tables.folder} --catalog {out_dir}/catalog --ingredient 測試起司".split()
    )
    assert "-102" in capsys.readouterr().out
