"""Tests for query plan properties that determine whether a job scales on a large cluster."""

import contextlib
import io
import re
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from deedstat import staging
from deedstat.operators import lookups, neighbours
from deedstat.operators.tuning import fit_grid
from deedstat.plans import cleaning, comparables, holdout, models, trends
from deedstat.sources import multiline


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Return a list that accumulates the row count of each shuffle in checkpointed plans."""
    counts, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def collect_shuffle_counts(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            collect_shuffle_counts(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            collect_shuffle_counts(plan.plan())
        elif plan.nodeName() == "Exchange":
            counts.append(plan.longMetric("shuffleRecordsWritten").value())
        for index in range(plan.children().size()):
            collect_shuffle_counts(plan.children().apply(index))

    def checkpoint_with_metrics(df):
        checkpointed_df = original_checkpoint(df)
        collect_shuffle_counts(df._jdf.queryExecution().executedPlan())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_metrics)
    return counts


def test_scan_prunes_columns_and_pushes_down_zipcode_filter(spark, small_register):
    plan = get_query_plan(trends.weekly_mean_price(spark, small_register))
    assert "struct<zipcode:int,sale_date:timestamp_ntz,sale_price_text:string>" in plan
    assert re.search(r"PushedFilters: \[.*Not\(EqualTo\(zipcode,0\)\)", plan)
    assert plan.count("Exchange") == 1


def test_split_and_predict_do_not_shuffle_sales(spark, small_register):
    sales = cleaning.clean_sales(spark, small_register)
    plan = get_query_plan(models.fit_price_model(sales).predict(holdout.split(sales)))
    assert plan.count("BroadcastHashJoin") == 4 and plan.count("md5") == 1
    assert not re.search(r"\bExchange|Window|Python|Cartesian|NestedLoop", plan)


def test_comparable_sales_are_pruned_before_shuffle(spark, monkeypatch, small_register):
    plans = []
    monkeypatch.setattr(
        neighbours, "checkpoint", lambda df: plans.append(get_query_plan(df)) or df
    )
    comparables.comparable_sales_prices(spark, small_register)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*5, Partial", plans[0])
    assert "address" not in plans[0]


def test_candidate_rows_are_shuffled_only_twice(spark, configure, shuffled_rows):
    # Disable AQE coalescing: a single partition would need no further shuffle in any plan.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    candidates = spark.range(5000).selectExpr("'hot' AS key", "id")
    queries = candidates.filter("id % 50 = 0")
    neighbours.with_nearest(queries, candidates, ["key"], F.col("id"), F.col("id"), 5)
    assert 5000 < sum(shuffled_rows) < 2.1 * 5000


def test_staged_csv_lines_are_fully_scanned_only_once(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    monkeypatch.setattr(
        multiline,
        "measure",
        lambda df: plans.append(get_query_plan(df)) or staging.measure(df),
    )
    (tmp_path / "a.csv").write_text("number,note\n" + '1,"two\nlines"\n' * 50)
    records = multiline.read_records(spark, [str(tmp_path)])
    plans += [get_query_plan(records.filter("opens_file")), get_query_plan(records)]
    scans_by_plan = [re.findall(r"PushedFilters: \[(.*?)\]", plan) for plan in plans]
    pushed_flags = [
        [set(re.findall(r"(?:^| )EqualTo\((\w+),true", scan)) for scan in scans]
        for scans in scans_by_plan
    ]
    assert pushed_flags == [
        [{"ends_split"}],
        [{"may_move", "may_open"}],
        [set(), {"may_move"}],
    ]
    staged_df = spark.read.parquet(*records.inputFiles())
    assert (staged_df.count(), staged_df.filter("may_move").count()) == (51, 1)


def test_job_count_does_not_scale_with_grid_size(spark, small_register):
    cells = models.price_cells(cleaning.clean_sales(spark, small_register))
    sc, job_counts = spark.sparkContext, []
    for grid_size in (2, 200):
        sc.setLocalProperty("spark.jobGroup.id", f"grid of {grid_size}")
        fit_grid(cells, ["borough", "zipcode"], range(grid_size)).score(cells).collect()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"grid of {grid_size}"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] <= job_counts[0] + 1


@pytest.mark.parametrize(
    ("penalties", "broadcast_bytes", "merged"),
    [(2, 2**26, False), (9, 2**26, True), (2, 0, True)],
)
def test_cells_are_shuffled_only_for_large_grids_or_non_broadcast_joins(
    spark, monkeypatch, shuffled_rows, penalties, broadcast_bytes, merged
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    level_exprs = ("id % 50 AS a", "id DIV 100 AS b")
    cells = spark.range(0, 5000, 1, 2).selectExpr(
        *level_exprs, "1L AS n", "double(id) AS mean"
    )
    fit_grid(cells, ["a", "b"], range(penalties))
    assert max(shuffled_rows) == (2500 if merged else 100)


def test_large_lookup_uses_skew_join_instead_of_broadcast(
    spark, configure, monkeypatch
):
    lookup = staging.measure(
        spark.range(3000).selectExpr("id AS k", "repeat('x', 100) AS label")
    )
    assert lookup.rows == 3000 and lookup.size_bytes > 300_000
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 300_000)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        }
    )
    skewed_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id % 3000) AS k"
    )
    result_df = lookups.join_lookup(skewed_df, lookup, ["k"]).agg(
        F.count("label"), F.max("id")
    )
    assert result_df.collect() == [(150_000, 149_999)]
    assert "skew=true" in get_query_plan(
        result_df
    ) and "Broadcast" not in get_query_plan(result_df)


def test_hot_key_is_salted_without_adaptive_execution(spark, configure, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 1000)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup = staging.measure(
        spark.range(3000).selectExpr("nullif(id, 0) AS k", "id AS label")
    )
    skewed_df = spark.range(0, 60_000, 1, 24).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 3000) AS k"
    )
    matched_df = lookups.join_lookup(skewed_df, lookup, ["k"]).filter(
        "label <=> coalesce(k, 0)"
    )
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000

    stream = spark.readStream.format("rate").load().selectExpr("value AS k")
    expected_key_counts = spark.range(1).selectExpr("7L AS k", "5000 AS n")
    assert lookups.join_lookup(stream, lookup, ["k"], expected_key_counts).columns == [
        "k",
        "label",
    ]


def test_size_estimate_includes_binary_and_nested_values(spark):
    nested = (
        "array(named_struct('parts', array(binary(repeat('x', 1000)), NULL))) AS nested"
    )
    assert 3000 < staging.measure(spark.range(3).selectExpr(nested)).size_bytes < 3500


def test_measure_succeeds_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(60)))
    start_time = time.monotonic()
    assert staging.measure(spark.range(7)).rows == 7
    assert time.monotonic() - start_time < 60


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_session_falls_back_to_warehouse_dir(monkeypatch):
    monkeypatch.delenv(staging.SCRATCH_DIR_ENV_VAR, raising=False)
    sc = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.sql.warehouse.dir": "file:/house"}
    )
    assert staging.get_shared_dir(session) == "file:/house/_scratch"


def test_scratch_path_uses_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1234")
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert staging.new_scratch_path(session, "split").startswith(
        "hdfs:///shared/split-"
    )
