"""Tests for persistent tables and scratch tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark import scratch
from shelfmark.plans.upkeep import compact_and_vacuum
from shelfmark.sources import files
from shelfmark.sources.collection import create_entries
from shelfmark.sources.tables import Layout, Table, materialize, write_clustered
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.stopping import Stopped, fail_before_publish


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "k string, v int").coalesce(1)


def get_input_buckets(df):
    return {Path(path).parent.name for path in df.inputFiles() if "key_bucket" in path}


def get_stored_file_sizes(table):
    table_dir = Path(table.path.removeprefix("file:"))
    return {
        path: path.stat().st_size
        for path in table_dir.rglob("*")
        if path.suffix in (".parquet", ".json")
    }


def test_table_can_be_replaced_from_its_own_data(spark, warehouse):
    original_df = warehouse["t"].replace(make_key_value_df(spark, ("a", 1)))
    warehouse["t"].replace(warehouse["t"].read().withColumn("w", col("v") + 1))
    assert_rows_equal(warehouse["t"].read(), [("a", 1, 2)])
    assert_rows_equal(original_df, [("a", 1)])
    old_data_dir = Path(files.input_paths(original_df)[0]).parent.name
    assert [Path(path).name for path in warehouse["t"].unused_paths()] == [
        old_data_dir,
        "0000000001.json",
    ]


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse["t"].replace(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        warehouse["t"].replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id = 7, raise_error('halfway'), id) AS id"
            )
        )
    assert_rows_equal(warehouse["t"].read(), [(0,), (1,), (2,)])


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse["absent"].read()


def test_retried_batch_overwrites_previous_attempt(spark, warehouse):
    table = warehouse["t"]
    for row, batch_id in [
        (("a", 1), 1),
        (("b", 2), 10),
        (("lost", 0), 11),
        (("c", 3), 11),
        (("c", 3), None),
    ]:
        assert_rows_equal(table.append(make_key_value_df(spark, row), batch_id), [row])
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), ("c", 3), ("c", 3)])


@pytest.mark.parametrize("layout", [Layout(), Layout(partition_by="k")])
def test_upsert_replaces_all_rows_per_key_with_special_characters_in_paths(
    spark, tmp_path, any_scale, layout
):
    table = Table(spark, str(tmp_path / "a b+%41 [x]{y}"), "t")
    special_key = "a/b=c {d} %20+é"
    table.replace(
        make_key_value_df(
            spark, ("a", 1), ("a", 2), (None, 3), (special_key, 4), ("007", 5)
        ),
        layout,
    )
    for _ in range(2):
        merged_df = table.upsert(
            make_key_value_df(spark, ("a", 7), ("a", 7), (None, 8), ("new", 9)), "k"
        )
    assert_rows_equal(
        merged_df,
        [("a", 7), ("a", 7), (None, 8), ("new", 9), (special_key, 4), ("007", 5)],
    )


def test_small_upsert_across_key_range_has_low_write_amplification(spark, warehouse):
    def make_hashed_df(step, suffix):
        return spark.range(0, 50_000, step).selectExpr(
            "md5(string(id)) AS k", f"sha2(concat(id, '{suffix}'), 512) AS v"
        )

    table = warehouse["t"]
    write_clustered(make_hashed_df(1, "old"), "k", table)
    sizes_before = get_stored_file_sizes(table)
    merged_df = table.upsert(make_hashed_df(50, "new"), "k")
    assert sizes_before.items() < get_stored_file_sizes(table).items()
    assert sum(get_stored_file_sizes(table).values()) < 1.05 * sum(
        sizes_before.values()
    )
    assert (
        merged_df.count() == 50_000
        and merged_df.intersect(make_hashed_df(50, "new")).count() == 1000
    )


def test_rows_appended_after_upsert_remain_visible(spark, warehouse):
    table = warehouse["t"]
    table.append(make_key_value_df(spark, ("a", 1), ("b", 1)), batch=0)
    table.upsert(make_key_value_df(spark, ("a", 2)), "k")
    table.append(make_key_value_df(spark, ("a", 3)))
    for _ in range(2):
        assert_rows_equal(table.read(), [("a", 2), ("a", 3), ("b", 1)])
        compact_and_vacuum(table)
    with pytest.raises(ValueError, match="changing its key"):
        table.upsert(make_key_value_df(spark), "v")


def test_compact_and_vacuum_removes_stale_data_after_failure_and_is_idempotent(
    spark, warehouse
):
    table = warehouse["t"]
    write_clustered(make_key_value_df(spark, ("gone", 0)), "k", table)
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 1), ("b", 1)))
    table.append(make_key_value_df(spark, ("b", 2), (None, 2)))
    expected = table.upsert(make_key_value_df(spark, ("a", 3)), "k").collect()
    with fail_before_publish("t"), pytest.raises(Stopped):
        compact_and_vacuum(table)
    assert_rows_equal(table.read(), expected)

    report = compact_and_vacuum(table)
    sizes_after = get_stored_file_sizes(table)
    assert (
        report.after.files < report.before.files
        and report.after.bytes < report.before.bytes
        and not report.left
    )
    stored_rows = [
        row
        for path in sizes_after
        if path.suffix == ".parquet"
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert_rows_equal([row.values() for row in stored_rows], expected)
    assert_rows_equal(table.lookup(create_entries(spark, ["a"])), [("a", 3)])
    compact_and_vacuum(table)
    assert (
        get_stored_file_sizes(table) == sizes_after
        and sum(path.suffix == ".json" for path in sizes_after) == 1
    )


def test_compaction_respects_target_file_size_and_allows_last_batch_retry(
    spark, warehouse
):
    table = warehouse["t"]
    for batch_id in range(3):
        table.append(
            spark.range(5000).selectExpr(
                f"sha(concat(id, '/{batch_id}')) AS k", f"{batch_id} AS v"
            ),
            batch_id,
        )
    compact_and_vacuum(table, file_bytes=100_000)
    sizes = [
        size
        for path, size in get_stored_file_sizes(table).items()
        if "compact" in path.parent.name
    ]
    assert len(sizes) > 3 and max(sizes) < 110_000
    table.append(make_key_value_df(spark, ("again", 2)), batch=2)
    assert_rows_equal(table.read().groupBy("v").count(), [(0, 5000), (1, 5000), (2, 1)])


def test_vacuum_reports_but_does_not_delete_files_from_other_runs(spark, warehouse):
    for value in range(2):
        warehouse["t"].replace(make_key_value_df(spark, ("a", value)))
    shutil.copytree(f"{warehouse.folder}/t", f"{warehouse.folder}/inherited")
    sizes_before = get_stored_file_sizes(warehouse["inherited"])
    assert len(compact_and_vacuum(warehouse["inherited"]).left) == 4
    assert sizes_before.items() < get_stored_file_sizes(warehouse["inherited"]).items()


def test_lookup_prunes_partitions_after_upsert(spark, warehouse):
    table = warehouse["t"]
    write_clustered(
        make_key_value_df(spark, *((f"k{n}", n) for n in range(400)), (None, 0)),
        "k",
        table,
    )
    merged_df = table.upsert(make_key_value_df(spark, ("k7", -7), ("k7", -7)), "k")
    matched_df = table.lookup(create_entries(spark, ["k7", "k7"]))
    assert_rows_equal(matched_df, [("k7", -7)] * 2)
    assert (
        len(get_input_buckets(matched_df)) == 1
        and len(get_input_buckets(merged_df)) == 16
    )
    assert "EqualTo(k,k7)" in get_physical_plan(matched_df, "formatted")
    assert_rows_equal(table.lookup(create_entries(spark, [])), [])


def test_write_clustered_sorts_within_files_and_splits_hot_key(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    key_expr = "if(id % 3 = 0, 'hot', md5(string(id))) AS k"
    df = spark.range(0, 60_000, 1, 8).selectExpr(key_expr, "sha(string(id)) AS v")
    stored_df = write_clustered(df, "k", warehouse["t"])
    keys_per_file = [
        pq.ParquetFile(path.removeprefix("file://")).read()["k"].to_pylist()
        for path in files.input_paths(stored_df)
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert max(keys.count("hot") for keys in keys_per_file) <= 5_000


def test_materialize_creates_table_or_view(spark, tmp_path):
    df = make_key_value_df(spark, ("a", 1))
    materialize(df, "kept", str(tmp_path))
    materialize(df, "kept_for_the_session")
    assert_rows_equal(
        Table(spark, str(tmp_path), "kept").read(),
        spark.sql("SELECT * FROM kept_for_the_session"),
    )


def test_scratch_tables_use_checkpoint_dir_and_delete_only_their_own_files(spark):
    retained_df = scratch.stash(spark.range(2))
    scratch_table = scratch.ScratchTable(spark.range(5), total=F.sum("id"))
    paths = [
        Path(path.removeprefix("file://"))
        for path in files.input_paths(scratch_table.rows)
    ]
    assert scratch_table.metrics == {"total": 10}
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) and path.exists()
        for path in paths
    )
    scratch_table.discard()
    assert not any(path.exists() for path in paths) and retained_df.count() == 2


def test_self_contained_job_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_paths = []

    @scratch.self_contained
    def job(df):
        intermediate_paths.extend(
            files.input_paths(intermediate_df := scratch.stash(df))
        )
        return intermediate_df.filter("id > 0")

    input_df = scratch.stash(spark.range(3))
    conf_before = spark.conf.getAll
    assert_rows_equal(job(input_df), [(1,), (2,)])
    assert intermediate_paths and not any(
        files.exists(spark, path) for path in intermediate_paths
    )
    assert input_df.count() == 3 and spark.conf.getAll == conf_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
