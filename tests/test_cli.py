import inspect

import pytest

from linewatch import cli
from tests.compare import collect_sorted_rows


def test_every_job_has_docstring_and_appears_in_help(capsys):
    assert all(inspect.getdoc(job) for job in cli.jobs().values())
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert (
        parse(
            ["stream_optical_alarms", "--source", "s", "--raise-below", "-28.5"]
        ).raise_below
        == -28.5
    )
    assert (
        parse(
            ["stream_vlan_registry", "--source", "s", "--files-per-batch", "2"]
        ).files_per_batch
        == 2
    )
    assert (
        parse(
            ["mikrotik_session_history", "--source", "s", "--drop-unnamed"]
        ).drop_unnamed
        is True
    )
    assert (
        parse(
            ["optical_port_discovery", "--source", "s", "--line-limit", "none"]
        ).line_limit
        is None
    )


def test_job_writes_result_to_output_path(spark, odd_source, target):
    cli.main(
        [
            "traffic_summary_huawei",
            "--source",
            odd_source,
            "--hosts",
            "h1",
            "007",
            "--output",
            target,
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(target).select("host").distinct()
    ) == [("007",), ("h1",)]
