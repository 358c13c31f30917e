import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tillroll
from tillroll.llm.__main__ import OPERATORS, parse_args


@pytest.mark.parametrize("operator", OPERATORS)
def test_parse_args_resolves_operator_by_name(operator):
    assert (
        parse_args([operator.__name__, "--data", "in", "--output", "out"]).operator
        is operator
    )


def test_command_writes_a_row_per_document(small_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "tillroll.llm",
        "token_counts",
        "--data",
        small_dir,
        "--output",
        tmp_path / "out",
    ]
    subprocess.run(
        command, cwd=Path(tillroll.__file__).parents[1], check=True, timeout=300
    )
    output_table = pq.read_table(tmp_path / "out")
    input_table = pq.read_table(f"{small_dir}/documents.parquet")
    expected_sizes = {
        row["doc_id"]: len((row["text"] or "").encode())
        for row in input_table.to_pylist()
    }
    assert {
        row["doc_id"]: row["n_bytes"] for row in output_table.to_pylist()
    } == expected_sizes
