"""Tests for the command-line interface."""

import pytest
from tillroll.cli import main
from tillroll.reports.months import yearly_growth
from tillroll.reports.rankings import track_sales


def test_run_and_sql_commands_print_results(spark, awkward, capsys):
    assert main(["run", awkward, "table_row_counts", "--rows", "20"]) == 0
    assert "|invoice_lines|2400 " in capsys.readouterr().out
    assert main(["sql", awkward, "SELECT max(year) AS last FROM v_monthly_sales"]) == 0
    assert capsys.readouterr().out == "last\n2024\n"
    assert main(["sql", awkward, "SELECT invoice_line_id FROM invoice_lines"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + 2400


def test_export_can_write_all_reports(spark, empty, tmp_path):
    assert main(["export", empty, str(tmp_path), "--reports", "all"]) == 0
    assert len(list(tmp_path.glob("[1-5]_*/*"))) == 35


def test_invalid_input_prints_error_and_exits_nonzero(spark, empty, tmp_path, capsys):
    assert main(["run", str(tmp_path), "top_tracks"]) == 1
    assert "table tracks is missing" in capsys.readouterr().err
    assert main(["sql", empty, "SELECT * FROM v_weekly_sales"]) == 1
    assert "v_weekly_sales" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", str(tmp_path), "top_tracks", "--every", "1 minute"])
    assert "does not take --every" in capsys.readouterr().err
