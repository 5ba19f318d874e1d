"""Test the command-line interface for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tillroll.llm.__main__ import main


def test_command_writes_result_and_output_files(spark, sample, tmp_path):
    main(["warc_round_trip", sample, str(tmp_path)])
    n_pages = pq.read_metadata(f"{sample}/pages.parquet").num_rows
    assert pq.read_table(tmp_path / "result").num_rows == n_pages
    assert list(tmp_path.glob("files/*.warc.gz"))


def test_help_lists_operators(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "near_duplicate_groups" in help_text and "read_table" not in help_text
