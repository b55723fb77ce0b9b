"""Connected components and group values with a hub that holds most rows."""

import random

import pytest
from pyspark.sql import functions as F

from eventlab.llm.components import connected_components, with_group_values


@pytest.fixture()
def as_on_large_tables(spark):
    """Joins shuffle and partitions stay apart, as they would on tables too large for less."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    edges = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 1060)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)] + [(7, 7), (0, 5), (5, 0)]
    lowest = {}

    def find(x):
        while lowest.setdefault(x, x) != x:
            x = lowest[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = sorted((find(a), find(b)))
            lowest[b] = a
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: find(x) for x in lowest}
    assert len(found) == len(lowest)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_group_values_are_whole_though_the_group_is_spread(spark, as_on_large_tables):
    rows = spark.range(20_000).select(F.when(F.col("id") < 19_000, 1).when(F.col("id") < 19_990, F.col("id")).alias("g"),
                                      F.when(F.col("id") != 5, F.col("id")).alias("m"))
    found = with_group_values(rows, "g", "m", n=(F.count("*"), F.sum), low=(F.min("m"), F.min))
    assert found.count() == 19_990
    hub = found.where("g = 1")
    assert [tuple(r) for r in hub.select("n", "low").distinct().collect()] == [(19_000, 0)]
    assert found.where("g > 1 and (n != 1 or low != m)").count() == 0
    per_task = [r["count"] for r in hub.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < 19_000 / 4
