"""Tests for CSV exports, batch tables and the shared checkpoint directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from auctionlake.session import materialize, resolve_output_folder, get_shared_folder
from auctionlake.sources import folders
from auctionlake.sources.batch_table import BatchTable, KeyedTable
from auctionlake.sources.csv_export import (
    EXPORT_HEADERS,
    read_export,
    write_rendered_export,
)
from tests.support import assert_same_rows, read_csv_parts

NAME_VALUE_SCHEMA = "name string, value int"


def test_export_round_trips_arbitrary_text(spark, out_dir):
    # Synthetic text fragments chosen to exercise CSV edge cases.
    fragments = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "NA",
        "₹",
        "🔑",
        "\ufeff",
        " ",
        "\x00",
        "\x1a",
    ]
    rng = random.Random(9)

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    rows = [
        {"zone_id": zone_id, **{name: make_random_text() for name in EXPORT_HEADERS}}
        for zone_id in range(3000)
    ]
    write_rendered_export(spark.createDataFrame(rows), out_dir)

    expected_rows = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(read_export(spark, out_dir), expected_rows)
    lines = [line for _, *body in read_csv_parts(out_dir) for line in body]
    assert lines == [
        [*(row[name] for name in EXPORT_HEADERS), str(row["zone_id"])] for row in rows
    ]


def test_batch_commits_are_idempotent_and_atomic(spark, out_dir):
    table = BatchTable(spark, out_dir, NAME_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.commit(spark.createDataFrame([("a", 1)], NAME_VALUE_SCHEMA), 1)
    table.commit(spark.createDataFrame([("replayed", 1)], NAME_VALUE_SCHEMA), 1)

    uncommitted_dir = Path(out_dir) / "batch-0000000002"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_text("half a file")
    assert table.read().collect() == [("a", 1)]

    table.commit(spark.createDataFrame([("b", 2)], NAME_VALUE_SCHEMA), 2)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    assert table.read(before=2).collect() == [("a", 1)]
    with pytest.raises(ValueError, match="comes after batch 2"):
        table.commit(table.read(), 0)


def test_upserts_keep_latest_row_across_compactions(spark, out_dir):
    table = KeyedTable(spark, out_dir, NAME_VALUE_SCHEMA, ["name"], compact_after=3)
    expected = {}
    for batch_no in range(8):
        changes = {
            None: batch_no,
            f"k{batch_no % 5}": batch_no if batch_no % 3 else None,
        }
        table.commit(
            spark.createDataFrame(list(changes.items()), NAME_VALUE_SCHEMA), batch_no
        )
        assert dict(table.read(before=batch_no).collect()) == expected
        expected.update(changes)
        assert_same_rows(
            table.read(),
            [{"name": name, "value": value} for name, value in expected.items()],
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_read_touched_filters_keys_before_shuffle(spark, out_dir, capsys):
    table = KeyedTable(spark, out_dir, NAME_VALUE_SCHEMA, ["name"])
    for batch_no in range(3):
        table.commit(
            spark.range(50).selectExpr(
                "string(nullif(id, 0)) AS name", f"{batch_no} AS value"
            ),
            batch_no,
        )
    keys_df = spark.sql("SELECT explode(array('7', '7', 'new', NULL)) AS name")
    assert table.read_touched(keys_df, before=0).collect() == []

    matched_df = table.read_touched(keys_df, before=2)
    matched_df.explain()
    plan_text = capsys.readouterr().out
    assert plan_text.rindex("Exchange hashpartitioning") < plan_text.index(
        "BroadcastHashJoin"
    )
    assert_same_rows(
        matched_df, [{"name": "7", "value": 1}, {"name": None, "value": 1}]
    )


def test_skips_batches_before_last_compaction(spark, out_dir, monkeypatch):
    # Simulate a long history with empty batch directories. The last batch was interrupted before it committed.
    dir_names = [
        f"{'whole' if batch_no % 16 == 0 else 'batch'}-{batch_no:010d}"
        for batch_no in range(52)
    ]
    for name in dir_names:
        Path(out_dir, name).mkdir(parents=True)
    for name in dir_names[:-1]:
        Path(out_dir, name, "_SUCCESS").touch()
    checked_dirs = set()
    is_finished = folders.is_finished

    def spy_is_finished(session, folder):
        checked_dirs.add(Path(folder).name)
        return is_finished(session, folder)

    monkeypatch.setattr(folders, "is_finished", spy_is_finished)
    table = KeyedTable(spark, out_dir, NAME_VALUE_SCHEMA, ["name"])
    assert (table.last_batch(), table.has_batch(50), table.has_batch(51)) == (
        50,
        True,
        False,
    )
    table.commit(spark.sql("SELECT 'a' AS name, 1 AS value"), 51)
    assert table.read().collect() == [("a", 1)]
    assert checked_dirs == set(dir_names[48:])


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert resolve_output_folder(spark, None).startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
