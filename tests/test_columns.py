"""Exact averages and times at the edges."""

from pyspark.sql import functions as F

from arbor.functions.columns import exact_avg4, iso_wall_clock, post_time


def test_average_of_millions_rounds_half_up(spark):
    rows = spark.createDataFrame([(150_000_049, 3_000_001), (1, 3), (1, 20_000), (0, 0)], "total long, n long")
    found = [str(r[0]) for r in rows.select(exact_avg4(F.col("total"), F.col("n"))).collect()]
    assert found == ["50.0000", "0.3333", "0.0001", "None"]


def test_time_followed_by_a_line_end_is_not_a_time(spark):
    rows = spark.createDataFrame([("2018-01-10 08:00:00",), ("2018-01-10 08:00:00\n",)], "t string")
    found = [r[0] for r in rows.select(iso_wall_clock(F.col("t"))).collect()]
    assert found[0] is not None and found[1] is None


def test_post_times_with_and_without_seconds(spark):
    times = ["2018-01-10T08:00Z", "2018-01-10 08:00", "2018-01-10T08:00:07.5-0500", "2018-01-10T08:00.5", "01/10/2018 08:00", "2018-02-30T08:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string").select("i", post_time(F.col("t")).cast("string").alias("t"))
    eight = "2018-01-10 08:00:00"
    assert [r.t for r in rows.orderBy("i").collect()] == [eight, eight, "2018-01-10 08:00:07", None, eight, None]
