"""Tests for the large-table utilities and the physical plans of queries."""

import re
from itertools import accumulate
from types import SimpleNamespace
from unittest import mock

import pytest
from py4j.java_gateway import JavaMember
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from quotelab import schema
from quotelab.operators.archive import extract_quotes
from quotelab.operators.quality import dataset_overview
from quotelab.operators.rankings import rank_top_n
from quotelab.operators.securities import security_profiles
from quotelab.operators.series import daily_market_summary, monthly_security_bars
from quotelab.queries import audits, ingestion, inputs, prices
from quotelab.scaling.cumulative import with_cumulative_sums, with_row_number
from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import materialize, get_checkpoint_dir, new_work_dir
from quotelab.sources.file_sets import PackedFiles
from quotelab.sources.revisable import RevisableTable, Split
from tests.helpers import assert_same_rows, make_df, make_quote, settings, to_tuples

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# The JVM does not JIT-compile methods above this size, which makes a stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def largest_partition_share(df):
    sizes = [size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/test-"
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_cumulative_sums_span_partitions(spark, tiny_limits):
    df = spark.range(4_000).select(
        "id", when(col("id") % 10 == 0, "small").alias("group")
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        sums_df = materialize(
            with_cumulative_sums(materialize(df), ["group"], [desc("id")], id=col("id"))
        ).table
        assert largest_partition_share(sums_df) < 0.4
    expected = []
    for group in ("small", None):
        ids = [
            row_id
            for row_id in reversed(range(4_000))
            if (row_id % 10 == 0) == bool(group)
        ]
        expected += [
            (row_id, group, running_sum, sum(ids))
            for row_id, running_sum in zip(ids, accumulate(ids))
        ]
    assert_same_rows(sums_df, expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_row_number_is_global_without_group_keys(spark, request, is_large):
    if is_large:
        request.getfixturevalue("tiny_limits")
    numbered_df = with_row_number(
        materialize(spark.range(100, numPartitions=7)), [], [desc("id")], "place"
    )
    assert_same_rows(numbered_df, [(row_id, 100 - row_id) for row_id in range(100)])


@pytest.mark.parametrize("n_rows", [5, 500])
def test_rank_top_n_returns_rows_in_rank_order(spark, n_rows):
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        top_rows = to_tuples(
            rank_top_n(spark.range(n_rows, numPartitions=4), [desc("id")], places=10)
        )
    assert top_rows == [(rank, n_rows - rank) for rank in range(1, min(n_rows, 10) + 1)]


@pytest.mark.parametrize("anti", [False, True])
def test_skew_safe_join_spreads_hot_key_across_partitions(spark, tiny_limits, anti):
    join_key = when(col("id") % 10 == 0, col("id")).otherwise(1)
    skewed_df = spark.range(4_000, numPartitions=8).select(join_key.alias("key"))
    lookup_df = (
        skewed_df.filter(col("key") < 2_000)
        .groupBy("key")
        .agg(count("*").alias("n_rows"))
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = materialize(
            skew_safe_join(skewed_df, lookup_df, ["key"], anti)
        ).table
        assert largest_partition_share(joined_df) < 0.4
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left_anti" if anti else "inner")
    )


def test_overwrite_preserves_other_partitions_and_earlier_snapshots(spark, tmp_path):
    table = RevisableTable.like(
        spark.range(0), str(tmp_path), Split("thirds", col("id") % 3)
    )
    assert table.read().isEmpty()
    table.replace(spark.range(6))
    snapshot_df = table.read()
    for row_id in range(3, 18, 3):
        table.replace_part(0, spark.range(row_id, row_id + 1))
    table.replace(spark.range(0), emptied=[2])
    reader = RevisableTable.open(spark, str(tmp_path))
    assert_same_rows(reader.read(), [(15,), (1,), (4,)])
    assert_same_rows(snapshot_df, spark.range(6))
    # Versions 1 and 6 hold the current partitions, and version 7 holds the manifest.
    assert reader.unused_folders() == [
        f"{tmp_path}/edition-{version:06d}" for version in (2, 3, 4, 5)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (audits.close_quality, {"cloture"}),
        (audits.year_distribution, {"seance"}),
        (prices.monthly_mean_trend, {"seance", "cloture"}),
        (prices.yearly_mean_trend, {"seance", "cloture"}),
        (prices.top_codes_per_year, {"seance", "code", "cloture"}),
        (ingestion.route_archive_files, {"path"}),
        (ingestion.fill_session_dates, {"path", "row_no", "seance"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan_of, query, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(query(spark, sample_dir), "formatted")
    )
    assert scans and all(set(re.findall(r"(\w+):", scan)) == columns for scan in scans)


@pytest.mark.parametrize(
    "query",
    [
        prices.yearly_close_histogram,
        prices.yearly_close_density,
        prices.yearly_box_stats,
    ],
)
def test_yearly_value_counts_avoid_shuffle_joins(spark, sample_dir, plan_of, query):
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin", plan_of(query(spark, sample_dir))
        )


def test_only_large_files_are_repartitioned_regardless_of_partition_count(spark):
    line = b"05/01/2010 11 001 ALPHA 7,8 7,9 7,7 8,0 120 4 948,0\n"
    contents = {f"{i}.txt": line for i in range(40)} | {"long.txt": line * 40_000}
    files_df = make_df(
        spark,
        [{"path": path, "content": contents[path]} for path in contents],
        schema.PACKED_FILE_SCHEMA,
    )
    parsed_df = extract_quotes(
        PackedFiles(files_df.repartition(20).checkpoint())
    ).select("path", spark_partition_id())
    file_partitions = set(to_tuples(parsed_df))
    assert (
        len(
            {
                partition_id
                for path, partition_id in file_partitions
                if path == "long.txt"
            }
        )
        > 2
    )
    assert all(
        partition_id < 20
        for path, partition_id in file_partitions
        if path != "long.txt"
    )


@pytest.mark.parametrize("adds_parts", [False, True])
def test_jvm_calls_per_write_do_not_grow_with_version_count(
    spark, tmp_path, adds_parts
):
    def count_jvm_calls_for_write(n_versions: int) -> int:
        path = tmp_path / str(n_versions)
        for version in range(1, n_versions):
            (path / f"edition-{version:06d}").mkdir(parents=True)
        (path / f"edition-{n_versions - 1:06d}" / "_COMPLETE").write_text(
            '{"split": "id", "parts": {}}'
        )
        df = spark.range(1, numPartitions=1)
        table = RevisableTable.like(df, str(path), Split("id", col("id")))
        table.replace(df)
        for partition in range(1, len(str(n_versions)) * adds_parts):
            table.replace_part(partition, df)
        with mock.patch.object(
            JavaMember, "__call__", autospec=True, side_effect=JavaMember.__call__
        ) as jvm_call_spy:
            if adds_parts:
                table.replace_part(99, df)
            else:
                table.merge(
                    df, lambda existing_df, updates_df: existing_df.union(updates_df)
                )
        return jvm_call_spy.call_count

    assert count_jvm_calls_for_write(10) >= count_jvm_calls_for_write(10_000)


def test_totals_are_null_on_int64_overflow_in_every_query(spark):
    volumes = [2**63 - 1, 2**63 - 2, 5]
    quotes_df = make_df(
        spark,
        [
            make_quote(cloture=1.0, quantite_negociee=volume, nb_transaction=1)
            for volume in volumes
        ],
    )
    for summarize in (
        dataset_overview,
        security_profiles,
        monthly_security_bars,
        daily_market_summary,
    ):
        assert to_tuples(summarize(quotes_df).select("total_volume")) == [(None,)]


def test_top_codes_per_year_applies_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(prices.top_codes_per_year(spark, sample_dir)),
    )


def test_extraction_runs_in_jvm_and_splits_each_file_once(spark, sample_dir, plan_of):
    quotes_df = extract_quotes(inputs.load_archive(spark, sample_dir))
    plan = plan_of(quotes_df)
    assert not re.search("Python|Arrow|Join|Window|Aggregate", plan)
    assert not any(
        "regexp_extract_all" in line for line in plan.splitlines() if " Filter " in line
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(quotes_df, "codegen"))
    assert method_sizes and max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
