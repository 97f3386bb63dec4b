"""Joins that broadcast only a side measured small enough."""

from tagloom.operators.joins import fits_broadcast, join_small


def _frames(spark):
    large = spark.createDataFrame([(i, f"images/{i}.png", b"x" * 10) for i in range(50)], "id long, path string, content binary")
    # A local relation has exact size statistics; a frame built from Python
    # rows does not, and is never broadcast.
    small = spark.sql("SELECT CAST(id AS BIGINT) AS id FROM VALUES (3), (7), (7), (99), (NULL) AS t(id)")
    return large, small


def test_small_side_is_broadcast(spark):
    large, small = _frames(spark)
    joined = join_small(large, small, "id")
    assert sorted(r["id"] for r in joined.collect()) == [3, 7, 7]
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_unknown_size_is_never_broadcast(spark):
    unknown = spark.createDataFrame([(3,)], "id long")
    assert not fits_broadcast(unknown)


def test_sides_are_merged_without_broadcast(spark):
    large, small = _frames(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not fits_broadcast(small)
        joined = join_small(large, small, "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" not in plan and sorted(r["id"] for r in joined.collect()) == [3, 7, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
