"""Test listing and running the built-in queries from the CLI."""

import pytest

from lauter.cli import main
from lauter.queries.catalog import discover_queries
from tests.helpers import day, rows


def test_list_shows_all_queries_with_descriptions_and_parameters(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert descriptions["audit_sample"].endswith("[size=10] [seed=42]")


def test_query_accepts_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "snapshot_as_of",
                awkward_dir,
                "--set",
                "day=2025-03-05",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(output_dir), "id", "snapshot_date") == [
        ("only", day(5))
    ]


@pytest.mark.parametrize(
    "assignment, complaint", [("rows=3", "it has size, seed"), ("size=many", "many")]
)
def test_invalid_parameter_exits_with_error_message(
    capsys, tmp_path, assignment, complaint
):
    with pytest.raises(SystemExit):
        main(["query", "audit_sample", str(tmp_path), "--set", assignment])
    assert complaint in capsys.readouterr().err
