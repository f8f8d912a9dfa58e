"""Ridership, capacity and punctuality reports over trip tables.

Each report is a single ``groupBy().agg()`` whose aggregates are all
partial, so Spark combines them map-side before the one shuffle on the group
key.  Inputs are expected to hold one row per record (see
``farebox.operators.records.distinct_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import calendar
from farebox.functions.clock import clock_hours
from farebox.functions.stats import summary_aggs, utilization
from farebox.operators.records import filter_trips, top_keys

GROUPINGS = ("hourly", "daily", "weekly", "monthly")


def period_columns(grouping: str, date_col: str = "service_date",
                   departure_col: str = "departure_time") -> dict:
    """Key columns of a time grouping.

    hourly: hour of the scheduled departure (may exceed 23); daily: the date
    value as stored; weekly: ISO year and week; monthly: calendar year and month.
    """
    if grouping == "hourly":
        return {"hour": clock_hours(departure_col)}
    if grouping == "daily":
        return {date_col: F.col(date_col)}
    if grouping == "weekly":
        return {"iso_year": calendar.iso_year(date_col), "iso_week": calendar.iso_week(date_col)}
    if grouping == "monthly":
        return {"year": F.year(date_col), "month": F.month(date_col)}
    raise ValueError(f"time_grouping must be one of {GROUPINGS}, got {grouping!r}")


def ridership_patterns(trips: DataFrame, time_grouping: str = "daily", route_filter=None,
                       start_date=None, end_date=None, date_col: str = "service_date",
                       route_col: str = "route_id", ridership_col: str = "ridership",
                       capacity_col: str = "capacity", departure_col: str = "departure_time",
                       with_capacity: bool = True) -> DataFrame:
    """Ridership statistics per time bucket, and per route when no route filter is set.

    Columns: bucket keys, [route], ridership_sum/mean/median/std/count,
    capacity_sum and utilization_rate = ridership_sum / capacity_sum.
    Rows whose bucket key is null (e.g. an unparseable departure time) are
    left out, as are rows with a null route when grouping by route.
    """
    df = filter_trips(trips, route_filter, start_date, end_date, date_col, route_col)
    keys = period_columns(time_grouping, date_col, departure_col)
    df = df.withColumns(keys)
    key_names = list(keys)
    if not route_filter:
        key_names.append(route_col)
    df = df.na.drop(subset=key_names)
    aggs = summary_aggs(ridership_col, "ridership")
    if with_capacity:
        aggs.append(F.coalesce(F.sum(capacity_col), F.lit(0)).alias("capacity_sum"))
    out = df.groupBy(*key_names).agg(*aggs)
    if with_capacity:
        out = out.withColumn("utilization_rate", utilization())
    return out


def daily_summary(trips: DataFrame, route_col: str = "route_id",
                  date_col: str = "service_date") -> DataFrame:
    """Per day and route: ridership sum, mean, median, count; capacity sum and mean; utilization."""
    return (trips.filter(F.col(route_col).isNotNull())
            .groupBy(date_col, route_col)
            .agg(*summary_aggs("ridership", stats=("sum", "mean", "median", "count")),
                 F.coalesce(F.sum("capacity"), F.lit(0)).alias("capacity_sum"),
                 F.avg("capacity").alias("capacity_mean"))
            .withColumn("utilization_rate", utilization()))


def performance_metrics(trips: DataFrame, metric: str = "delay", on_time_threshold: float = 5.0,
                        route_filter=None, start_date=None, end_date=None,
                        route_col: str = "route_id", date_col: str | None = "service_date") -> DataFrame:
    """Delay statistics per route and day, with the on-time share.

    on_time_percentage is the 0-1 fraction of the group's records whose delay
    is at most the threshold; a null delay counts as late.
    """
    df = filter_trips(trips, route_filter, start_date, end_date,
                      date_col or "service_date", route_col)
    keys = [route_col] + ([date_col] if date_col else [])
    m = F.col(metric)
    return (df.filter(F.col(route_col).isNotNull())
            .groupBy(*keys)
            .agg(F.avg(m).alias(f"{metric}_mean"),
                 F.median(m).cast("double").alias(f"{metric}_median"),
                 F.stddev_samp(m).alias(f"{metric}_std"),
                 F.min(m).alias(f"{metric}_min"),
                 F.max(m).alias(f"{metric}_max"),
                 F.count(m).alias(f"{metric}_count"),
                 F.avg(F.when(m <= on_time_threshold, 1.0).otherwise(0.0))
                 .alias("on_time_percentage")))


def compare_routes(trips: DataFrame, metric: str = "ridership", time_period: str | None = None,
                   top_n: int | None = None, route_col: str = "route_id",
                   date_col: str = "service_date") -> DataFrame:
    """Statistics of a metric per route, optionally per day, ISO week or month.

    With a period each row also carries ``total_<metric>``, the route's sum
    over all periods; without one, ``<metric>_sum`` is named
    ``total_<metric>``.  ``top_n`` keeps all rows of the N routes with the
    largest total (ties to the smaller route).
    """
    df = trips.filter(F.col(route_col).isNotNull())
    keys = [route_col]
    if time_period:
        grouping = {"day": "daily", "week": "weekly", "month": "monthly"}.get(time_period, time_period)
        cols = period_columns(grouping, date_col)
        df = df.withColumns(cols)
        keys += list(cols)
    out = df.groupBy(*keys).agg(*summary_aggs(metric))
    total = f"total_{metric}"
    if time_period:
        out = out.withColumn(total, F.sum(f"{metric}_sum").over(Window.partitionBy(route_col)))
    else:
        out = out.withColumnRenamed(f"{metric}_sum", total)
    if top_n:
        best = (out.groupBy(route_col).agg(F.max(total).alias("_t"))
                .orderBy(F.desc("_t"), F.asc(route_col)).limit(top_n).select(route_col))
        out = out.join(F.broadcast(best), route_col, "left_semi")
    return out


def stop_performance(trips: DataFrame, metric: str = "ridership", route_filter=None,
                     top_n: int | None = None, route_col: str = "route_id",
                     stop_col: str = "stop_id") -> DataFrame:
    """Statistics per stop (and route, when unfiltered); ``top_n`` keeps the rows with the largest sum."""
    df = filter_trips(trips, route_filter, route_col=route_col).filter(F.col(stop_col).isNotNull())
    keys = [stop_col] if route_filter else [route_col, stop_col]
    df = df.na.drop(subset=keys)
    out = df.groupBy(*keys).agg(*summary_aggs(metric))
    if top_n:
        out = out.orderBy(F.desc(f"{metric}_sum"), *[F.asc(k) for k in keys]).limit(top_n)
    return out


def trend_series(trips: DataFrame, top_n: int = 10, route_col: str = "route_id",
                 date_col: str = "service_date") -> DataFrame:
    """Weekly series for the busiest routes plus a network row per week.

    One partial aggregate per (week, route) feeds both levels: the top-route
    rows (semi join with the broadcast top-N list) and the network rows
    (route null) summed over every route, null routes included.
    """
    per_route = (trips.withColumn("period_label", calendar.iso_week_label(date_col))
                 .groupBy("period_label", route_col)
                 .agg(F.coalesce(F.sum("ridership"), F.lit(0)).alias("ridership_sum"),
                      F.count("ridership").alias("ridership_count")))
    best = (per_route.filter(F.col(route_col).isNotNull())
            .groupBy(route_col).agg(F.sum("ridership_sum").alias("_t"))
            .orderBy(F.desc("_t"), F.asc(route_col)).limit(top_n).select(route_col))
    routes = per_route.join(F.broadcast(best), route_col, "left_semi")
    network = (per_route.groupBy("period_label")
               .agg(F.sum("ridership_sum").alias("ridership_sum"),
                    F.sum("ridership_count").alias("ridership_count"))
               .withColumn(route_col, F.lit(None).cast("string")))
    cols = ["period_label", route_col, "ridership_sum", "ridership_count"]
    return (routes.select(*cols).unionByName(network.select(*cols))
            .withColumn("ridership_mean",
                        F.try_divide(F.col("ridership_sum").cast("double"),
                                     F.nullif(F.col("ridership_count"), F.lit(0))))
            .select("period_label", route_col, "ridership_sum", "ridership_mean",
                    "ridership_count"))


#: Name and label of each period of a trend table.
PERIODS = {"daily": lambda date: F.date_format(date, "yyyy-MM-dd"), "weekly": calendar.iso_week_label,
           "monthly": lambda date: F.date_format(date, "yyyy-MM")}


def period_trends(trips: DataFrame, top_n: int = 10, periods: dict = PERIODS) -> DataFrame:
    """Ridership series of several periods for the busiest routes, and for the network (route_id null).

    Records are summed per day and route once; days are then grouped into all periods together.
    """
    daily = trips.groupBy("service_date", "route_id").agg(F.sum("ridership").alias("sum"), F.count("ridership").alias("count"))
    total = F.coalesce(F.sum("sum"), F.lit(0)).cast("bigint")
    best = daily.where("route_id is not null").groupBy("route_id").agg(total.alias("_total")).orderBy(
        F.desc("_total"), "route_id").limit(top_n).select(F.col("route_id").alias("_best"))
    labels = F.array(*[F.struct(F.lit(name).alias("period"), label("service_date").alias("period_label")) for name, label in periods.items()])
    rows = daily.join(F.broadcast(best), F.col("route_id") == F.col("_best"), "left").select(
        F.explode(labels).alias("_p"), "_best", "sum", "count").select("_p.*", "_best", "sum", "count")
    # Routes outside the best share one group, which counts towards the network alone.
    period = [F.col("period"), F.col("period_label")]
    grouped = rows.groupingSets([period, [*period, F.col("_best")]], *period, F.col("_best")).agg(
        total.alias("ridership_sum"), F.sum("count").alias("ridership_count"), F.grouping("_best").alias("_network"))
    return grouped.where("_network = 1 or _best is not null").select(
        "period", "period_label", F.col("_best").alias("route_id"), "ridership_sum",
        F.try_divide(F.col("ridership_sum").cast("double"), F.col("ridership_count")).alias("ridership_mean"), "ridership_count")


def bracket_index(col, edges) -> F.Column:
    """0-based index of the right-closed bracket (edges[i], edges[i+1]] holding the value."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i in range(len(edges) - 1):
        cond = (c > edges[i]) & (c <= edges[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def bracket_labels(edges) -> list[str]:
    return [f"{edges[i]:g}-{edges[i + 1]:g}%" for i in range(len(edges) - 1)]


def bracket_table(spark: SparkSession, edges, extra: list[tuple[str, list]] | None = None) -> DataFrame:
    """The dense table of brackets (and optional extra key values), for zero-filling."""
    rows = [(label, i) for i, label in enumerate(bracket_labels(edges))]
    schema = T.StructType([T.StructField("bracket", T.StringType()),
                           T.StructField("bracket_order", T.IntegerType())])
    for name, values in extra or []:
        rows = [r + (v,) for r in rows for v in values]
        schema = schema.add(T.StructField(name, T.StringType()))
    return spark.createDataFrame(rows, schema)


REMOTE_EDGES = (0, 10, 20, 30, 40, 50, 60, 70, 100)
REMOTE_EDGES_20 = (0, 20, 40, 60, 80, 100)


def remote_work_impact(trips: DataFrame, edges=REMOTE_EDGES, remote_col: str = "remote_work_percent",
                       route=None) -> DataFrame:
    """Ridership statistics per right-closed remote-work bracket, empty brackets kept."""
    spark = trips.sparkSession
    df = filter_trips(trips, route) if route else trips
    stats = (df.withColumn("bracket_order", bracket_index(remote_col, edges))
             .filter(F.col("bracket_order").isNotNull())
             .groupBy("bracket_order")
             .agg(F.avg("ridership").alias("ridership_mean"),
                  F.median("ridership").cast("double").alias("ridership_median"),
                  F.stddev_samp("ridership").alias("ridership_std"),
                  F.count("ridership").alias("ridership_count")))
    return (F.broadcast(bracket_table(spark, edges)).join(stats, "bracket_order", "left")
            .select("bracket", "bracket_order", "ridership_mean", "ridership_median",
                    "ridership_std", F.coalesce("ridership_count", F.lit(0)).alias("ridership_count")))


def weekday_weekend_impact(trips: DataFrame, edges=REMOTE_EDGES_20,
                           remote_col: str = "remote_work_percent",
                           date_col: str = "service_date") -> DataFrame:
    """Mean ridership per 20-point bracket and day type (Weekday/Weekend), all pairs kept."""
    spark = trips.sparkSession
    stats = (trips.withColumns({
        "bracket_order": bracket_index(remote_col, edges),
        "day_type": F.when(calendar.is_weekend(date_col), "Weekend").otherwise("Weekday")})
        .filter(F.col("bracket_order").isNotNull())
        .groupBy("bracket_order", "day_type")
        .agg(F.avg("ridership").alias("ridership_mean"),
             F.count("ridership").alias("ridership_count")))
    dense = bracket_table(spark, edges, [("day_type", ["Weekday", "Weekend"])])
    return (F.broadcast(dense).join(stats, ["bracket_order", "day_type"], "left")
            .select("bracket", "day_type", "ridership_mean",
                    F.coalesce("ridership_count", F.lit(0)).alias("ridership_count")))


def approx_quantiles(trips: DataFrame, col: str = "ridership", probs=(0.5, 0.9, 0.99),
                     keys=("route_id", "year", "month"), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with a bounded sketch (rank error ~ n/accuracy)."""
    df = trips.withColumns({"year": F.year("service_date"), "month": F.month("service_date")})
    df = df.filter(F.col(col).isNotNull()).na.drop(subset=list(keys))
    q = F.percentile_approx(col, list(probs), accuracy)
    names = [f"p{round(p * 100)}" for p in probs]
    out = df.groupBy(*keys).agg(F.count(col).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_per_route(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct trips and stops per route and month; exact record count."""
    df = (trips.filter(F.col("route_id").isNotNull())
          .withColumns({"year": F.year("service_date"), "month": F.month("service_date")}))
    return (df.groupBy("route_id", "year", "month")
            .agg(F.approx_count_distinct("trip_id", rsd).alias("trips"),
                 F.approx_count_distinct("stop_id", rsd).alias("stops"),
                 F.count(F.lit(1)).alias("records")))


def route_box_stats(trips: DataFrame, metric: str = "delay", top_n: int = 15,
                    route_col: str = "route_id", whisker: float = 1.5) -> DataFrame:
    """Box-plot figures per route for the ``top_n`` routes with the highest median.

    Quartiles interpolate linearly between order statistics.  A second pass
    over the rows of the kept routes finds the whiskers (the most extreme
    values within ``whisker`` IQRs of the box) and counts the outliers.
    """
    vals = trips.filter(F.col(route_col).isNotNull() & F.col(metric).isNotNull())
    quart = (vals.groupBy(route_col)
             .agg(F.percentile(metric, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
                  F.count(metric).alias("n"))
             .select(route_col, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"), "n")
             .orderBy(F.desc("median"), F.asc(route_col)).limit(top_n))
    fences = quart.withColumns({
        "_lo": F.col("q1") - whisker * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + whisker * (F.col("q3") - F.col("q1"))})
    m = F.col(metric)
    whiskers = (vals.join(F.broadcast(fences.select(route_col, "_lo", "_hi")), route_col)
                .groupBy(route_col)
                .agg(F.min(F.when(m >= F.col("_lo"), m)).alias("whisker_low"),
                     F.max(F.when(m <= F.col("_hi"), m)).alias("whisker_high"),
                     F.count_if((m < F.col("_lo")) | (m > F.col("_hi"))).alias("outlier_count")))
    return (fences.join(whiskers, route_col)
            .select(route_col, "q1", "median", "q3", "whisker_low", "whisker_high",
                    "outlier_count", "n"))


def capacity_pressure(trips: DataFrame, route_col: str = "route_id",
                      departure_col: str = "departure_time") -> DataFrame:
    """Per route and departure hour: departures with a load reading, how many ran over capacity,
    that share, and the mean load factor (ridership / capacity).

    Only records with ridership and a positive capacity count as readings.
    """
    load = F.col("ridership") / F.col("capacity")
    return (trips.withColumn("hour", clock_hours(departure_col))
            .filter(F.col(route_col).isNotNull() & F.col("hour").isNotNull()
                    & F.col("ridership").isNotNull() & (F.col("capacity") > 0))
            .groupBy(route_col, "hour")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_if(F.col("ridership") > F.col("capacity")).alias("over_capacity"),
                 F.avg(load).alias("mean_load_factor"))
            .withColumn("over_capacity_share", F.col("over_capacity") / F.col("departures"))
            .select(route_col, "hour", "departures", "over_capacity", "over_capacity_share",
                    "mean_load_factor"))


def performance_comparison(trips: DataFrame, metric: str = "delay", plot_type: str = "boxplot",
                           top_n: int = 15, group: str = "route_id") -> DataFrame:
    """The data behind a performance chart, per route or per another column named by ``group``.

    ``utilization`` is ridership / capacity per row.  The ``top_n`` groups with
    the highest median are kept; ``boxplot`` gives box figures, ``density``
    kernel density curves and ``bar`` means with standard errors.
    """
    from farebox.operators import charts
    df = trips
    if metric == "utilization":
        df = df.withColumn("utilization", F.try_divide(F.col("ridership").cast("double"),
                                                       F.nullif(F.col("capacity"), F.lit(0)).cast("double")))
    if plot_type == "boxplot":
        return route_box_stats(df, metric, top_n, route_col=group)
    vals = df.filter(F.col(group).isNotNull() & F.col(metric).isNotNull())
    best = top_keys(vals, group, top_n, F.median(metric))
    kept = vals.join(F.broadcast(best), group, "left_semi")
    if plot_type == "density":
        return charts.kde_curves(kept, group, metric)
    if plot_type == "bar":
        return charts.group_means(kept, [group], metric)
    raise ValueError("plot_type must be boxplot, density or bar")
