"""End-to-end CLI tests, from configuration file to output tables."""

import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.helpers import at, row_multiset, create_df
from tidehouse.cli import build_parser
from tidehouse.loads.config import LoadConfig
from tidehouse.operators.readings import READING_EVENT_SCHEMA
from tidehouse.sources.jdbc import embedded_database
from tidehouse.sources.streams import TOPIC_RECORD_SCHEMA
from tidehouse.streaming.runs import BatchOutput

EXAMPLE_CONFIG = Path(__file__).parents[1] / "examples" / "feeds.toml"


@pytest.fixture
def tidehouse(spark):
    def run_command(command):
        args = build_parser().parse_args(shlex.split(command))
        args.job(spark, args)

    return run_command


def test_seeds_and_loads_database_source(spark, tidehouse, new_table, tmp_path, capsys):
    target = new_table()
    audit = new_table()
    config = tmp_path / "feeds.toml"
    names_file = tmp_path / "names.txt"
    names_file.write_text("Ann\nBo\n")
    with embedded_database(spark) as database:
        config.write_text(
            f'[database]\nurl = "{database.url}"\n'
            f'[[feeds]]\nsource = "orders"\ntarget = "{target.name}"\nsplit_by = "id"\n'
        )
        with pytest.raises(ValueError, match="--only"):
            tidehouse(f"seed {config} --names {names_file}")
        tidehouse(
            f"seed {config} --names {names_file} --run-date 2024-11-19 --only orders"
        )
        tidehouse(f"initial-load {config} --cutoff 20241110")
        tidehouse(f"nightly {config} --run-date 2024-11-19 --audit-table {audit.name}")
        tidehouse(f"preview {config}")
        tidehouse(f"incremental-load {config} --rule number --etl-date 20241119")
        tidehouse(f"extract {config} --output {tmp_path}/extract")
        source_rows = row_multiset(database.read("orders"))

    assert source_rows.total() == 500
    assert (
        row_multiset(target.read().drop("etl_date"))
        == source_rows
        == row_multiset(spark.read.parquet(f"{tmp_path}/extract/orders"))
    )
    assert target.partitions() == [("20241110",), ("20241118",), ("20241119",)]
    assert "new_rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "file_format, suffix", [("parquet", ".parquet"), ("text", ".txt")]
)
def test_load_and_report_commands_on_file_source(
    spark, tidehouse, new_table, tmp_path, capsys, file_format, suffix
):
    target = new_table()
    config = tmp_path / "feeds.toml"
    rows = [(day, f"202411{day}") for day in range(13, 19)]
    create_df(spark, rows, "id bigint, modified_time string").write.parquet(
        f"{tmp_path}/source"
    )
    config.write_text(
        f'[[feeds]]\nsource = "orders"\ntarget = "{target.name}"\n'
        f'path = "{tmp_path}/source"\nformat = "{file_format}"\n'
    )
    for command in [
        f"backfill {config} --first-day 20241113 --last-day 20241114",
        f"catch-up {config} --first-day 20241115 --last-day 20241115",
        f"remove-repeats {target.name}",
        f"reload-days {config} --first-day 20241117 --last-day 20241117",
        f"validated-load {config} --run-date 2024-11-19",
        f"rollback {config} --last-good-day 20241117",
        f"lookback-load {config} --run-date 2024-11-19",
        f"compact {target.name}",
        f"status {config} --run-date 2024-11-19",
        f"reconcile {config}",
        f"show-partitions {target.name}",
        f"show-tables {target.name.partition('.')[0]}",
        f"unused-folders {target.name}",
    ]:
        tidehouse(command)
    assert row_multiset(target.read().drop("etl_date")) == row_multiset(rows)
    assert all(file.endswith(suffix) for file in target.read().inputFiles())
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "first_missing",
            "surplus_rows",
            "etl_date=20241117",
            "is_partition",
        )
    )


def test_current_snapshot_and_history_tables_track_source_changes(
    spark, tidehouse, new_table, tmp_path
):
    target = new_table().name
    config = tmp_path / "feeds.toml"
    for version, rows in enumerate(
        [[(1, "20241116"), (2, "20241116")], [(1, "20241117")]]
    ):
        source = f"{tmp_path}/source{version}"
        create_df(spark, rows, "id bigint, modified_time string").write.parquet(source)
        config.write_text(
            f'[[feeds]]\nsource = "orders"\ntarget = "{target}"\npath = "{source}"\n'
        )
        for command in ("upsert-current", "merge-snapshot", "merge-history"):
            tidehouse(f"{command} {config}")
    assert row_multiset(spark.table(f"{target}_current")) == row_multiset(
        [(1, "20241117"), (2, "20241116")]
    )
    assert row_multiset(spark.table(f"{target}_snapshot")) == row_multiset(
        [(1, "20241117")]
    )
    assert row_multiset(spark.table(f"{target}_history")) == row_multiset(
        [
            (1, "20241116", "20241117", 1),
            (1, "20241117", None, 2),
            (2, "20241116", None, 1),
        ]
    )


def test_load_text_and_copy_partition(tidehouse, new_table, tmp_path, capsys):
    table = new_table()
    tidehouse(
        f"create-table {table.name} 'id int' --partition-by day hour --format text"
    )
    (tmp_path / "ids.txt").write_text("7\n")
    for _ in range(2):
        tidehouse(
            f"load-text {table.name} {tmp_path}/ids.txt --partition day=06/hour=01"
        )
    assert capsys.readouterr().out == "took 1 new files\ntook 0 new files\n"
    tidehouse(
        f"copy-partition {table.name} --from-partition day=06 --partition day=07/hour=02"
    )
    assert row_multiset(table.read()) == row_multiset(
        [(7, "06", "01"), (7, "07", "02")]
    )


def test_decodes_and_encodes_json_lines_with_renamed_fields(spark, tidehouse, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "people.json").write_text('{"name2":"Ann","age2":"30"}\n{"name2":\n')
    decode_command = f"decode-json {tmp_path}/people.json {tmp_path}/rows name2:name:string age2:age:int"
    tidehouse(decode_command)
    tidehouse(
        f"encode-json {tmp_path}/rows/decoded=true {tmp_path}/lines years:age:int who:name:string"
    )
    assert row_multiset(spark.read.text(f"{tmp_path}/lines")) == row_multiset(
        [('{"years":30,"who":"Ann"}',)]
    )
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/rows/decoded=false")
    ) == row_multiset([('{"name2":', None, None)])
    with pytest.raises(FileExistsError):
        tidehouse(decode_command)


@pytest.mark.parametrize(
    "command, sums",
    [
        ("running-sums --size 5 --by-source --hourly", [10, 35]),
        ("session-sums --time processed_at --show", [45]),
    ],
)
def test_result_table_commands(tidehouse, folder, new_table, new_inbox, command, sums):
    source = new_inbox(READING_EVENT_SCHEMA).deliver(
        [(i, 1, at(i), at(i), str(i)) for i in range(10)]
    )
    table = new_table()
    tidehouse(
        f"{command} {source.path} {table.name} --checkpoint {folder.path}/progress"
    )
    assert sorted(row.reading_sum for row in table.read().collect()) == sums


@pytest.mark.parametrize(
    "command", ["window-sums --end-of-input", "count-sums --by-source"]
)
def test_window_commands(tidehouse, folder, new_inbox, command):
    events = [(i, 1, at(i), at(i), str(i)) for i in range(10)]
    source = new_inbox(READING_EVENT_SCHEMA).deliver(
        events[:7], [*events[7:], (10, 1, at(10), at(10), "ten")]
    )
    root = folder.path
    tidehouse(
        f"{command} {source.path} {root}/out --checkpoint {root}/progress --set-aside {root}/aside --limit 1"
    )
    assert sorted(
        row.reading_sum for row in BatchOutput(folder / "out").read().collect()
    ) == [10, 35]
    assert [row.reading for row in BatchOutput(folder / "aside").read().collect()] == [
        "ten"
    ]


def test_limit_handles_out_of_order_files(tidehouse, folder, new_inbox):
    events = [(i, 1, at(i), at(i), str(i)) for i in range(15)]
    source = new_inbox(READING_EVENT_SCHEMA).deliver(events[1:10:2], events[:10:2])
    root = folder.path
    command = f"window-sums {source.path} {root}/out --checkpoint {root}/progress --set-aside {root}/aside"
    tidehouse(f"{command} --limit 1")
    source.deliver(events[12:], [*events[10:12], (15, 1, at(14), at(0), "100")])
    with pytest.raises(StreamingQueryException, match="arrived before"):
        tidehouse(command)
    tidehouse(f"{command} --any-order --end-of-input")
    assert sorted(
        row.reading_sum for row in BatchOutput(folder / "out").read().collect()
    ) == [10, 35, 160]


def test_window_feed_writes_closed_windows_to_table(
    tidehouse, folder, new_table, new_inbox
):
    source = new_inbox(READING_EVENT_SCHEMA).deliver(
        [(1, 1, None, at(0), "7"), (2, 2, None, at(11), "1")]
    )
    table = new_table()
    tidehouse(
        f"window-feed {source.path} {table.name} --checkpoint {folder.path}/run --set-aside {folder.path}/aside"
    )
    assert row_multiset(table.read().select("window_kind", "reading_sum")) == {
        ("sliding", 7): 5,
        ("session", 7): 1,
    }


def test_log_root_texts_prints_to_stdout_in_subprocess(new_inbox, tmp_path):
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver([(41, 3, at(0), None, '"hello"')])
    command = [
        sys.executable,
        "-m",
        "tidehouse",
        "log-root-texts",
        source.path,
        "-",
        "--checkpoint",
        tmp_path / "run",
    ]
    env = os.environ | {"PYTHONPATH": str(EXAMPLE_CONFIG.parents[1])}
    stdout = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, check=True
    ).stdout
    assert "|3|41|string|hello|" in stdout.replace(" ", "")


def test_log_commands(tidehouse, folder, new_table, new_inbox):
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(odd_tables.ROWS["mall_log"])
    root = folder.path
    table = new_table()
    tidehouse(f"log-root-texts {source.path} {root}/texts --checkpoint {root}/writing")
    tidehouse(
        f"log-ingest {source.path} {table.name} --checkpoint {root}/ingesting --quarantine {root}/bad"
    )
    assert (folder / "texts").read().count() == len(odd_tables.ROWS["mall_log"])
    assert table.read().count() + (folder / "bad").read().count() == len(
        odd_tables.ROWS["mall_log"]
    )


def test_lists_plans_and_saves_plan_output(tidehouse, folder, data_dirs, capsys):
    tidehouse("plans")
    assert (
        "high_watermarks: How far each warehouse table is loaded."
        in capsys.readouterr().out
    )
    tidehouse(f"plan high_watermarks {data_dirs['odd']} --output {folder.path}/result")
    assert (folder / "result").read().count() == 5


def test_example_config_reads_password_from_environment(spark, monkeypatch):
    # Dummy password for testing only.
    monkeypatch.setenv("MALL_DB_PASSWORD", "made-up")
    config = LoadConfig.read(EXAMPLE_CONFIG, only=["coupon_use"])
    assert [entry.day_columns for entry in config.entries] == [
        ["get_time", "used_time", "pay_time"]
    ]
    assert config.connect(spark).options == {"user": "etl", "password": "made-up"}
    with pytest.raises(ValueError, match="no feed"):
        LoadConfig.read(EXAMPLE_CONFIG, only=["unknown"])
