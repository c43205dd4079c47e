"""Trip aggregations behind the dashboards, the views and the OD analyses.

All of them are hash aggregations that Spark splits into a map-side partial
step and a final step, so a hot station (or any hot key) is pre-aggregated in
every task before anything is shuffled.  Keys marked "drop-null" leave NULL
keys out, as the dashboards do; the views keep the NULL group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.time import MICROS_PER_MINUTE, duration_min, month_start, weekday_name, whole_seconds_between
from pedalflow.operators.trips import with_demand_features


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _values(trips: DataFrame, column: str, name: str, keep_null: bool) -> DataFrame:
    """One row with the distinct values of ``column`` ascending by bytes; a NULL, when kept, goes last."""
    values = trips.select(F.col(column).alias("v")).distinct()
    sorted_values = F.array_sort(F.collect_list("v"))
    has_null = F.max(F.col("v").isNull().cast("int")) == 1
    kept = F.when(has_null, F.concat(sorted_values, F.array(F.lit(None).cast("string")))).otherwise(sorted_values)
    return values.agg((kept if keep_null else sorted_values).alias(name))


# ---------------------------------------------------------------- headline figures

def trip_kpis(trips: DataFrame) -> DataFrame:
    """Trips, mean duration (2 decimals), distinct start station names, distinct rides.

    ``unique_rides`` counts distinct ``ride_id`` values (the dashboard labels it
    as bikes, but it counts rides).
    """
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.bround(F.avg(duration_min()), 2).alias("avg_duration_min"),
        F.count_distinct("start_station_name").alias("stations"),
        F.count_distinct("ride_id").alias("unique_rides"),
    )


#: Relative standard error of the approximate distinct counts.  0.015 gives
#: sketches of 2^13 registers (about 1.15% error), so a 5% miss is a rare
#: event; halving it would quadruple the sketch and its fixed cost per task.
DISTINCT_RSD = 0.015


def approx_trip_kpis(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``trip_kpis`` with HyperLogLog++ distinct counts (relative std. error ``rsd``).

    Distinct counts merge fixed-size sketches instead of shuffling every value,
    so the cost stays flat over many years of trips.  The mean is exact.
    """
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(duration_min()).alias("avg_duration_min"),
        F.approx_count_distinct("start_station_name", rsd).alias("stations"),
        F.approx_count_distinct("ride_id", rsd).alias("unique_rides"),
    )


def overview_kpis(trips: DataFrame) -> DataFrame:
    """Trips, distinct start station names, mean duration (2 decimals), distinct bike types."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_distinct("start_station_name").alias("stations"),
        F.bround(F.avg(duration_min()), 2).alias("avg_duration_min"),
        F.count_distinct("rideable_type").alias("bike_types"),
    )


def filter_domain(trips: DataFrame) -> DataFrame:
    """Values a user can filter on: first and last date, rider types, bike types and
    start station names.  Only the station list drops NULL."""
    day = F.to_date("started_at")
    found = trips.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    for column, name, keep_null in (("member_casual", "rider_types", True), ("rideable_type", "bike_types", True),
                                    ("start_station_name", "start_stations", False)):
        found = found.crossJoin(_values(trips, column, name, keep_null))  # one row each
    return found


# ---------------------------------------------------------------- simple counts

def trips_by_day(trips: DataFrame) -> DataFrame:
    """Trips per start date; drop-null."""
    return (trips.where(_not_null("started_at"))
            .groupBy(F.to_date("started_at").alias("date")).agg(F.count(F.lit(1)).alias("trips")))


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per start hour over all days; drop-null."""
    return (trips.where(_not_null("started_at"))
            .groupBy(F.hour("started_at").alias("hour")).agg(F.count(F.lit(1)).alias("trips")))


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per weekday name of the start, listed alphabetically; drop-null."""
    return (trips.where(_not_null("started_at"))
            .groupBy(weekday_name("started_at").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("trips")).orderBy("weekday"))


def _split(trips: DataFrame, column: str, label: str) -> DataFrame:
    return (trips.where(_not_null(column)).groupBy(F.col(column).alias(label))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(label).asc()))


def rider_type_split(trips: DataFrame) -> DataFrame:
    """``(user_type, count)`` per rider type, largest first; drop-null."""
    return _split(trips, "member_casual", "user_type")


def bike_type_split(trips: DataFrame) -> DataFrame:
    """``(bike_type, count)`` per bike type, largest first; drop-null."""
    return _split(trips, "rideable_type", "bike_type")


def duration_by_bike_type(trips: DataFrame) -> DataFrame:
    """Mean exact duration in minutes per bike type; drop-null."""
    return (trips.where(_not_null("rideable_type")).groupBy("rideable_type")
            .agg(F.avg(duration_min()).alias("avg_duration_min")))


def duration_histogram(trips: DataFrame, bins: int = 50) -> DataFrame:
    """Trips per equal-width duration bin between the shortest and longest duration.

    ``d = hi`` falls in the last bin; when all durations are equal there is one
    bin.  The bounds are one aggregated row, joined to every trip by broadcast.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    durations = trips.select(duration_min().alias("d")).where(F.col("d").isNotNull())
    bounds = durations.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).select(
        F.lit(0).alias("k"), "lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("width")
    )
    binned = durations.withColumn("k", F.lit(0)).join(F.broadcast(bounds), "k")
    raw_bin = F.floor((F.col("d") - F.col("lo")) / F.col("width")) + 1
    bin_no = F.when(F.col("width") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = binned.groupBy(bin_no.alias("bin"), "lo", "width").agg(F.count(F.lit(1)).alias("trips"))
    start = F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("width")
    return counted.select(
        "bin",
        start.alias("bin_start"),
        (start + F.col("width")).alias("bin_end"),
        "trips",
    )


# ---------------------------------------------------------------- maps and flows

def start_density(trips: DataFrame) -> DataFrame:
    """Trips per exact start coordinate; drop-null."""
    return (trips.where(_not_null("start_lat", "start_lng"))
            .groupBy("start_lat", "start_lng").agg(F.count(F.lit(1)).alias("trips")))


def hourly_start_density(trips: DataFrame) -> DataFrame:
    """Trips per start hour and exact start coordinate; drop-null."""
    return (trips.where(_not_null("started_at", "start_lat", "start_lng"))
            .groupBy(F.hour("started_at").alias("hour"), "start_lat", "start_lng")
            .agg(F.count(F.lit(1)).alias("trips")))


def hourly_flows(trips: DataFrame) -> DataFrame:
    """Trips per start hour and exact start and end coordinates; drop-null."""
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    return (trips.where(_not_null("started_at", *coords))
            .groupBy(F.hour("started_at").alias("hour"), *coords)
            .agg(F.count(F.lit(1)).alias("trip_count")))


def od_matrix(trips: DataFrame) -> DataFrame:
    """Long origin-destination matrix: trips per (start name, end name); drop-null."""
    return (trips.where(_not_null("start_station_name", "end_station_name"))
            .groupBy("start_station_name", "end_station_name")
            .agg(F.count(F.lit(1)).alias("trips")))


def od_matrix_wide(trips: DataFrame) -> DataFrame:
    """Wide OD matrix: a row per start name, a column per end name, gaps 0.

    The long matrix is aggregated first, so the pivot works on one row per pair.  A
    table with a column per station suits a report; at scale use the long form.
    """
    long = od_matrix(trips)
    names = [r[0] for r in long.select("end_station_name").distinct().orderBy("end_station_name").collect()]
    wide = long.groupBy("start_station_name").pivot("end_station_name", names).agg(F.sum("trips"))
    # One fill over all count columns: building a separate expression per
    # destination would cost a round trip to the JVM for each of them.
    return wide.na.fill(0)


def od_from(trips: DataFrame, origin: str) -> DataFrame:
    """Destinations reached from ``origin`` (exact start name) with trip counts."""
    return (trips.where((F.col("start_station_name") == origin) & _not_null("end_station_name"))
            .groupBy("end_station_name").agg(F.count(F.lit(1)).alias("trips")))


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Daily departures, arrivals and net change of bikes per station id.

    Departures and arrivals are unioned as (station, date, 1, 0) and
    (station, date, 0, 1) rows and summed in one aggregation, so both sides are
    pre-aggregated in every task and no join is needed.
    """
    dep = trips.where(_not_null("start_station_id", "started_at")).select(
        F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date"),
        F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = trips.where(_not_null("end_station_id", "ended_at")).select(
        F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date"),
        F.lit(0).alias("d"), F.lit(1).alias("a"))
    flows = dep.unionByName(arr).groupBy("station_id", "date").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def demand_features(trips: DataFrame) -> DataFrame:
    """Trips per (date, hour) of the start with weekday, weekend and rush-hour flags."""
    hourly = (trips.where(_not_null("started_at"))
              .groupBy(F.to_date("started_at").alias("date"), F.hour("started_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("trips")))
    with_day = hourly.withColumn("weekday", weekday_name("date"))
    return with_demand_features(with_day).select(
        "date", "hour", "weekday", "trips", "is_weekend", "rush_hour")


# ---------------------------------------------------------------- views

def monthly_metrics(trips: DataFrame) -> DataFrame:
    """Per (month, rider type, bike type): trips and mean completed minutes.

    A month is the first day at 00:00; durations are whole seconds (fraction
    dropped) over 60.  NULL keys form their own groups.
    """
    secs = whole_seconds_between("started_at", "ended_at")
    return trips.groupBy(
        month_start("started_at").alias("month"), "member_casual", "rideable_type"
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(secs / F.lit(60.0)).alias("avg_duration_min"),
    )


def station_popularity(trips: DataFrame) -> DataFrame:
    """Trips started per exact start station name; NULL is its own group."""
    return trips.groupBy("start_station_name").agg(F.count(F.lit(1)).alias("trips_started"))


# ---------------------------------------------------------------- top-k

def _top(counted: DataFrame, count_col: str, keys: list[str], n: int) -> DataFrame:
    """The ``n`` largest rows by count, ties by key ascending (a distributed top-k)."""
    return counted.orderBy(F.col(count_col).desc(), *[F.col(k).asc() for k in keys]).limit(n)


def top_start_stations(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest start names as ``(station, trips)``; drop-null."""
    counted = (trips.where(_not_null("start_station_name"))
               .groupBy(F.col("start_station_name").alias("station"))
               .agg(F.count(F.lit(1)).alias("trips")))
    return _top(counted, "trips", ["station"], n)


def top_end_stations(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest end names as ``(station, trips)``; drop-null."""
    counted = (trips.where(_not_null("end_station_name"))
               .groupBy(F.col("end_station_name").alias("station"))
               .agg(F.count(F.lit(1)).alias("trips")))
    return _top(counted, "trips", ["station"], n)


def top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most travelled directed (start name, end name) pairs."""
    counted = od_matrix(trips).withColumnRenamed("trips", "trip_count")
    return _top(counted, "trip_count", ["start_station_name", "end_station_name"], n)


def route_network(trips: DataFrame, n: int = 50) -> DataFrame:
    """The top ``n`` routes folded into an undirected edge list; both directions add."""
    top = top_routes(trips, n)
    return top.groupBy(
        F.least("start_station_name", "end_station_name").alias("station_a"),
        F.greatest("start_station_name", "end_station_name").alias("station_b"),
    ).agg(F.sum("trip_count").cast("bigint").alias("weight"))


# ---------------------------------------------------------------- approximate top-k

def approx_top_routes(trips: DataFrame, n: int = 20, tracked: int = 20_000) -> DataFrame:
    """The heaviest directed routes, found in one pass with Spark's mergeable frequent-item sketch.

    ``tracked`` routes are followed by each sketch; the more there are, the smaller the
    error of a count.  Only sketches are shuffled, never rows.
    """
    route = F.to_json(F.struct("start_station_name", "end_station_name"))
    found = (trips.where(_not_null("start_station_name", "end_station_name")).select(route.alias("route"))
             .agg(F.expr(f"approx_top_k(route, {int(n)}, {int(tracked)})").alias("top")).select(F.inline("top")))
    names = F.from_json("item", "start_station_name string, end_station_name string")
    return found.select(names.alias("r"), F.col("count").cast("bigint").alias("trip_count")).select("r.*", "trip_count")


def duration_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of the trip duration in minutes per bike type and rider type.

    Trips without both times are left out; NULL types form groups of their own.  The rank
    of each value is off by at most the group's rows divided by ``accuracy``.
    """
    cuts = [25, 50, 75, 90, 99]
    found = (trips.where(_not_null("started_at", "ended_at")).withColumn("minutes", duration_min())
             .groupBy("rideable_type", "member_casual")
             .agg(F.count(F.lit(1)).alias("trips"), F.percentile_approx("minutes", [c / 100 for c in cuts], accuracy).alias("p")))
    return found.select("rideable_type", "member_casual", "trips", *[F.col("p")[i].alias(f"p{c}") for i, c in enumerate(cuts)])


# ---------------------------------------------------------------- several charts at once

def dashboard_breakdowns(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes for every chart of the trip page, from one scan.

    One row per ``breakdown`` (all, day, hour, weekday, start_station, rider_type,
    bike_type) and ``value`` as text; NULL values are left out.
    """
    charts = {"day": F.date_format("started_at", "yyyy-MM-dd"), "hour": F.hour("started_at").cast("string"),
              "weekday": weekday_name("started_at"), "start_station": F.col("start_station_name"),
              "rider_type": F.col("member_casual"), "bike_type": F.col("rideable_type")}
    keyed = trips.select(*[c.alias(name) for name, c in charts.items()], duration_min().alias("minutes"))
    found = keyed.groupingSets([[], *[[name] for name in charts]], *charts).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("minutes").alias("avg_duration_min"),
        F.coalesce(*[F.when(F.grouping(name) == 0, F.lit(name)) for name in charts], F.lit("all")).alias("breakdown"))
    value = F.when(F.col("breakdown") == "all", F.lit("all")).otherwise(F.coalesce(*charts))
    return found.select("breakdown", value.alias("value"), "trips", "avg_duration_min").where("value is not null")


# ---------------------------------------------------------------- figures that add up over days

#: Registers of a distinct count, as a power of two: an error of about 1%, and 8 KB for each day.
SKETCH_BITS = 13


def daily_figures(trips: DataFrame) -> DataFrame:
    """Per start date what headline figures of any range of dates are made of.

    Distinct stations and rides are kept as sketches, which merge without counting a
    value twice that is seen on several days.
    """
    micros = F.timestamp_diff("MICROSECOND", "started_at", "ended_at")
    return trips.where(_not_null("started_at")).groupBy(F.to_date("started_at").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(micros).alias("duration_us"), F.count(micros).alias("timed_trips"),
        F.hll_sketch_agg("start_station_name", SKETCH_BITS).alias("stations"), F.hll_sketch_agg("ride_id", SKETCH_BITS).alias("rides"))


def kpis_by_range(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Headline figures of each distinct (``first_date``, ``last_date``), both inclusive, from ``daily_figures`` alone.

    Distinct counts are estimates; a range without trips has counts of 0.
    """
    ranges = ranges.select("first_date", "last_date").distinct()
    dates = F.when(F.col("first_date") <= F.col("last_date"), F.sequence("first_date", "last_date"))
    days = ranges.select("*", F.explode_outer(dates).alias("date"))
    distinct = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0))
    return days.join(daily, "date", "left").groupBy("first_date", "last_date").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("total_trips"),
        (F.sum("duration_us") / F.nullif(F.sum("timed_trips"), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))).alias("avg_duration_min"),
        distinct("stations").alias("stations"), distinct("rides").alias("unique_rides"))
