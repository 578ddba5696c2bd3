"""Options of the report operators: bucketed filters, changes as ratios, columns against columns, null columns of a
pivot, medians of buckets, rare paths and read-only datasets. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from farelens.operators import aggregates as agg
from farelens.operators import filters as flt
from farelens.operators.graph import event_paths
from farelens.operators.timeseries import resample_reduce
from farelens.operators.windows import diff_columns
from farelens.sources.files import virtual_dataset

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def visits(spark):
    days = [(1, "a", 4.0), (1, "a", 6.0), (1, None, 9.0), (2, "b", 1.0), (15, "a", 3.0)]
    return spark.createDataFrame([(dt.datetime(2024, 1, d, 10, tzinfo=UTC), k, v) for d, k, v in days], "at timestamp, kind string, v double")


def test_numbers_on_time_columns_are_milliseconds(visits):
    at = int(dt.datetime(2024, 1, 2, 10, tzinfo=UTC).timestamp() * 1000)
    assert [visits.filter(flt.compare("at", op, at, "timestamp")).count() for op in ("==", "<", ">=")] == [1, 3, 2]
    assert visits.filter(flt.compare("v", ">", "3", "double")).count() == 3


def test_time_range_over_buckets(visits):
    noon = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    assert visits.filter(flt.time_range("at", end=noon)).count() == 3
    assert visits.filter(flt.time_range("at", noon, grain="P1D")).count() == 2
    assert visits.filter(flt.time_range("at", end=noon, grain="P1W")).count() == 4      # the whole week that starts before noon


def test_change_as_ratio_and_growth(visits):
    def change(mode):
        return {tuple(r.path): r.change for r in agg.hierarchy_change(visits, ["kind"], F.to_date("at"), mode=mode).collect()}
    assert change("difference") == {(): -2, ("a",): -1, ("b",): 0, (None,): -1}
    assert change("ratio") == {(): 1 / 3, ("a",): 0.5, ("b",): None, (None,): 0.0}
    assert change("growth") == {(): 1 / 3 - 1, ("a",): -0.5, ("b",): None, (None,): -1.0}


def test_difference_between_columns(spark):
    df = spark.createDataFrame([(1, 10, 4)], "a int, b int, c int")
    assert tuple(diff_columns(df, ["a", "b", "c"]).first()) == (None, 9, -6)
    assert tuple(diff_columns(df, ["a", "b", "c"], -2).first()) == (-3, None, None)


def test_pivot_names_the_null_column(visits):
    out = agg.pivot(visits, [], "kind", ["a", None], {"v": F.sum("v")})
    assert out.first().asDict() == {"a": 13.0, "<NULL>": 9.0}


def test_median_of_buckets(visits):
    out = resample_reduce(visits, "at", "v", "P1W", 7).orderBy("bucket").collect()
    assert [(r["count"], r["sum"], r["median"]) for r in out] == [(4, 20.0, 5.0), (0, 0.0, None), (1, 3.0, 3.0)]


def test_rare_paths_are_left_out(spark):
    rows = [("s1", 1, "open"), ("s1", 2, "quote"), ("s2", 3, "open"), ("s2", 4, "search")]
    events = spark.createDataFrame([(s, i, e, dt.datetime(2024, 1, 1, 0, i, tzinfo=UTC)) for s, i, e in rows],
                                   "session_id string, event_id long, event_type string, event_ts timestamp").withColumn("received_at", F.col("event_ts"))
    assert [tuple(r) for r in event_paths(events, min_count=2).collect()] == [(["open"], 1, 2)]


def test_datasets_only_read(spark, visits):
    visits.createOrReplaceTempView("made_up_visits")
    assert virtual_dataset(spark, "WITH x AS (SELECT * FROM made_up_visits) SELECT count(*) AS n FROM x -- all\n;").first().n == 5
    with pytest.raises(ParseException):
        virtual_dataset(spark, "DROP VIEW made_up_visits")
    assert spark.catalog.tableExists("made_up_visits")


def test_service_names(spark):
    ports = spark.createDataFrame([(989,), (636,), (119,), (162,)], "port int")
    assert [r.port for r in ports.filter(flt.port_predicate("port", "IN", ["ftps", "LDAPS", "nntp", "snmp"])).collect()] == [989, 636, 119]
