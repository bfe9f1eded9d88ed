"""Test running a plan from the CLI when the library is not on the workers' Python path."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import tidehouse


def test_cli_writes_report_and_ships_library_to_workers(corpus_dir, tmp_path):
    source_root = str(Path(tidehouse.__file__).parents[1])
    script = f"import sys; sys.path.append({source_root!r}); from tidehouse.llm.__main__ import main; main()"
    subprocess.run(
        [sys.executable, "-c", script, "quality-rules", corpus_dir, "report"],
        cwd=tmp_path,
        check=True,
    )
    assert len(pq.read_table(tmp_path / "report")) == len(
        pq.read_table(f"{corpus_dir}/documents.parquet")
    )
