"""File-based tables: which files each write mode modifies, and exactly-once writes under failure."""

from itertools import count
from types import SimpleNamespace

import pytest

from reqwatch import schemas
from reqwatch.sources.scratch import materialize, create_scratch_dir
from reqwatch.sources.tables import TableLayout, Table
from tests.rows import make_df, collect_sorted_tuples
from tests.support import list_data_files, dying_before_move

LAYOUT = TableLayout(
    schemas.struct_of(value=schemas.INT, dt=schemas.STRING), partition="dt"
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, ({"value": value, "dt": dt} for value, dt in pairs), LAYOUT.schema
    )


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a new Table at the same path, simulating a process restart."""
    return lambda layout=LAYOUT: Table(spark, str(tmp_path), layout)


def test_missing_table_reads_as_empty(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path / "missing"), LAYOUT).read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("value", "int"), ("dt", "string")],
        0,
    )


def test_replace_clears_listed_partitions_and_preserves_unaffected_files(
    reopen, rows, tmp_path
):
    reopen().append(rows((1, "a"), (2, "b"), (3, "c")))
    unaffected_files = list_data_files(tmp_path / "dt=c")
    reopen().replace(rows((4, "b"), (5, "d")), partitions=["a"])
    assert collect_sorted_tuples(reopen().read()) == [(3, "c"), (4, "b"), (5, "d")]
    assert list_data_files(tmp_path / "dt=c") == unaffected_files


def test_plain_parquet_reader_sees_only_current_rows(spark, reopen, rows, tmp_path):
    reopen().append(rows((1, "a")))
    reopen().replace(rows((2, "b")))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [(2, "b")]


def test_partition_values_with_special_characters_round_trip(reopen, rows):
    special_values = ["2025/01/10", "10:30 =%2F", "é#?"]
    reopen().append(rows(*enumerate(special_values)))
    reopen().replace(rows((7, special_values[0])), partitions=[])
    assert sorted(reopen().partitions()) == sorted(special_values)
    assert collect_sorted_tuples(reopen().read(special_values)) == [
        (1, special_values[1]),
        (2, special_values[2]),
        (7, special_values[0]),
    ]


def test_append_is_idempotent_per_write_id_across_restarts(reopen, rows):
    for write_id in ("batch-1", "batch-1", "batch-2"):
        reopen().append(rows((1, "a")), write_id)
    assert collect_sorted_tuples(reopen().read()) == [(1, "a")] * 2


@pytest.mark.parametrize("fatal_move", range(6))
def test_update_retried_after_crash_applies_exactly_once(reopen, rows, fatal_move):
    def run_update():
        def transform(existing_df):
            return (
                existing_df.filter("dt = 'b'")
                .selectExpr("value * 10 AS value", "dt")
                .union(rows((9, "new")))
            )

        reopen().update(transform, ["a", "b"], "batch-1")

    reopen().append(rows((1, "a"), (2, "b"), (3, "c")))
    move_counter = count()
    with dying_before_move(lambda target: next(move_counter) == fatal_move):
        run_update()
    run_update()
    assert collect_sorted_tuples(reopen().read()) == [(3, "c"), (9, "new"), (20, "b")]


@pytest.mark.parametrize("fatal_move", range(4))
def test_append_retried_after_crash_applies_exactly_once(reopen, rows, fatal_move):
    reopen().append(rows((1, "a")))
    move_counter = count()
    with dying_before_move(lambda target: next(move_counter) == fatal_move):
        reopen().append(rows((2, "a"), (3, "b")), "batch-1")
    reopen().append(rows((2, "a"), (3, "b")), "batch-1")
    assert collect_sorted_tuples(reopen().read()) == [(1, "a"), (2, "a"), (3, "b")]


def test_task_failure_leaves_table_unchanged(reopen, rows):
    reopen().append(rows((1, "a")))
    with pytest.raises(Exception, match="lost"):
        reopen().update(lambda df: df.filter("assert_true(value < 0, 'lost') IS NULL"))
    assert collect_sorted_tuples(reopen().read()) == [(1, "a")]


@pytest.mark.parametrize(
    "layout", [LAYOUT, TableLayout(LAYOUT.schema)], ids=["partitioned", "flat"]
)
def test_replace_backs_up_files_from_other_runs_and_deletes_only_its_own(
    reopen, rows, tmp_path, layout
):
    reopen(layout).append(rows((0, "a")))
    (previous_run_file,) = list_data_files(tmp_path)
    table = reopen(layout)
    for value in (1, 2, 3):
        table.replace(rows((value, "a")))
    assert collect_sorted_tuples(table.read()) == [(3, "a")]
    assert [path.name for path in list_data_files(tmp_path / ".replaced")] == [
        previous_run_file.name
    ]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows((1, "a")), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "test")
