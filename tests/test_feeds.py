from contextlib import contextmanager

from pyspark.sql import functions as F

from keyloom.sources.tables import with_position
from keyloom.streaming import feeds, upserts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def broadcast_below(spark, size: str):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_positions_do_not_move_the_table(spark, tmp_path):
    spark.range(0, 100, 1, 5).write.parquet(f"{tmp_path}/rows")
    with broadcast_below(spark, "-1"):
        placed = with_position(spark.read.parquet(f"{tmp_path}/rows"))
        assert "SortMergeJoin" not in plan_of(placed)
        assert sorted(r["_pos"] for r in placed.collect()) == list(range(100))


def test_orphan_check_keeps_keys_off_the_driver(spark):
    feed = spark.createDataFrame([(1,), (2,), (2,), (None,)], "account long")
    found = feeds.orphan_stream(feed, spark.range(2), "account", "id")
    assert "Broadcast" not in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [(2, 2)]


def test_upsert_groups_each_batch_once(spark, tmp_path, monkeypatch):
    grouped = []
    newest = upserts.newest
    monkeypatch.setattr(upserts, "newest", lambda *args: grouped.append(1) or newest(*args))
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, None)], "id long, version long, value string")
    table = upserts.UpsertTable(spark, f"{tmp_path}/table", rows.schema, "id", "version")
    table.merge(rows, 0)
    table.merge(rows.withColumn("version", F.col("version") + 1).where("id = 2"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 2, "b"), (2, 2, None)]
    assert len(grouped) == 2
