"""Tests for the command-line interface."""

import pyarrow.parquet as pq

from stockaudit import cli
from stockaudit.queries import audit
from tests.builders import write_input_files, order


def test_options_are_derived_from_query_parameters():
    argv = [
        "audit_report",
        "tables",
        "--sales-org",
        "2000",
        "--material-type",
        "--well-formed-only",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.query, options.data_dir) == (audit.audit_report, "tables")
    assert (options.material_type, options.sales_org, options.mode) == (
        None,
        "2000",
        "format",
    )
    assert options.well_formed_only is True


def test_help_lists_all_queries():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.all_queries())


def test_result_is_written_or_printed(spark, sample_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    load_args = [
        "order_extract_trial_load",
        sample_dir,
        "--limit",
        "3",
        "--store-dir",
        str(tmp_path / "store"),
    ]
    cli.main([*load_args, "--output", str(tmp_path / "result")])
    assert (
        pq.read_table(tmp_path / "result")["out_message"].to_pylist()
        == ["3 Rows affected"] * 3
    )
    cli.main(load_args)
    assert capsys.readouterr().out.count("3 Rows affected") == 3
    cli.main(["load_log", str(tmp_path / "store")])
    assert capsys.readouterr().out.count("3 Rows affected") == 2
    cli.main(
        [
            "read_result",
            str(tmp_path / "store"),
            "order_extract",
            "--output",
            str(tmp_path / "read"),
        ]
    )
    assert pq.read_table(tmp_path / "read").num_rows == 3


def test_empty_load_prints_status_and_failed_load_exits_with_code_1(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    load_args = [
        "order_extract_trial_load",
        write_input_files(tmp_path, order_headers=[]),
        "--store-dir",
        str(tmp_path / "store"),
    ]
    assert (
        cli.main(load_args) == 0
        and "loaded\t0\t0 Rows affected" in capsys.readouterr().err
    )
    write_input_files(tmp_path, order_headers=[order("01234567890")])
    assert (
        cli.main(load_args) == 1
        and "failed\t0\tVALUE_TOO_WIDE" in capsys.readouterr().err
    )
