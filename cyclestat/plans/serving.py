"""Scoring requests against the readings: what happened afterwards, and how far inputs have drifted.

``*_SQL`` constants restate the results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.functions.columns import compose_timestamp
from cyclestat.functions.ordering import quantile_buckets, running_sum
from cyclestat.operators import gram
from cyclestat.operators import models as mdl
from cyclestat.plans.modeling import LINEAR_FEATURES, scoring_columns
from cyclestat.plans.prepare import split_rows
from cyclestat.plans.readings import raw_feed, readings
from cyclestat.session import ensure_checkpoint_dir, scratch_path
from cyclestat.sources import requests as req
from cyclestat.sources.feed import MEASURES, reading_versions, readings_sql
from cyclestat.sources.tables import read_table


def target_hours(requests: DataFrame) -> DataFrame:
    """One row per valid request with ``target_ts``, the hour it asks about.

    That is the first full hour at or after the request whose hour of day is
    the payload's; null if the payload holds no whole hour from 0 to 23.
    """
    r = req.request_inputs(requests, ["hour"])
    hour = F.when((F.col("hour") == F.floor("hour")) & F.col("hour").between(0, 23), F.col("hour").cast("int"))
    day = F.to_date("requested_at")
    today = compose_timestamp(day, hour)
    target = F.when(today >= F.col("requested_at"), today).otherwise(compose_timestamp(F.date_add(day, 1), hour))
    return r.select("request_id", "station_id", "requested_at", target.alias("target_ts"))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The demand that followed each scoring request; requests without a reading stay, with ``found`` false."""
    asked = target_hours(read_table(spark, root, "score_requests"))
    happened = readings(spark, root).select("station_id", F.col("ts").alias("target_ts"), "demand", F.lit(True).alias("found"))
    return asked.join(happened, ["station_id", "target_ts"], "left").select(
        "request_id", "station_id", "requested_at", "target_ts", "demand", F.coalesce("found", F.lit(False)).alias("found"))


def latest_known(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per request the latest hour of its station with a demand known at that moment (``last_ts``, ``last_demand``).

    ``versions`` are the versions of readings with ``known_from`` and
    ``valid_to``. One that was never replaced counts from ``known_from`` on, so
    a running maximum over time finds the latest: first over the days of a
    station, then within each day. The few replaced ones are looked up by the
    days on which they counted.
    """
    pair = F.struct("ts", "demand")
    known = versions.where(F.col("demand").isNotNull())
    asked = requests.where(F.col("station_id").isNotNull()).select("request_id", "station_id", F.col("requested_at").alias("at"))
    lasting = known.where(F.col("valid_to").isNull()).select(
        F.lit(None).cast("long").alias("request_id"), "station_id", F.col("known_from").alias("at"), pair.alias("known"))
    events = lasting.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier_days = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("station_id", "day").agg(F.max("known").alias("_day")).select(
        "station_id", "day", F.max("_day").over(earlier_days).alias("before"))
    so_far = Window.partitionBy("station_id", "day").orderBy("at")  # equal times count: the frame is by value
    running = events.withColumn("known", F.max("known").over(so_far)).where(F.col("request_id").isNotNull())
    lasting = running.join(carried, ["station_id", "day"]).select("request_id", F.greatest("known", "before").alias("known"))
    replaced = known.where(F.col("valid_to") > F.col("known_from")).select(
        "station_id", "known_from", "valid_to", pair.alias("known"),
        F.explode(F.sequence(F.to_date("known_from"), F.to_date("valid_to"))).alias("day"))
    replaced = asked.withColumn("day", F.to_date("at")).join(replaced, ["station_id", "day"]).where(
        (F.col("known_from") <= F.col("at")) & (F.col("at") < F.col("valid_to"))).select("request_id", "known")
    return lasting.unionByName(replaced).groupBy("request_id").agg(F.max("known").alias("known")).select(
        "request_id", F.col("known.ts").alias("last_ts"), F.col("known.demand").alias("last_demand"))


def demand_known(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Each request (see :func:`target_hours`) with the past demand of its station known when it was made.

    ``versions`` are those of ``feed.reading_versions``. A version is known
    from its arrival, or from its hour if it arrived before, until the next
    version of the same hour arrives. The 26 hours that lags and mean need are
    looked up by station and hour, so no task depends on how busy a station is.
    """
    versions = versions.select("station_id", "ts", "demand", F.greatest("valid_from", "ts").alias("known_from"), "valid_to").checkpoint()
    requests = requests.checkpoint()
    hour = compose_timestamp(F.to_date("requested_at"), F.hour("requested_at"))
    day, week = F.expr("INTERVAL 24 HOURS"), F.expr("INTERVAL 168 HOURS")
    recent = F.sequence(hour - day, hour, F.expr("INTERVAL 1 HOUR"))
    looked_up = requests.withColumn("ts", F.explode(F.array_distinct(F.concat(recent, F.array(F.col("target_ts") - week)))))
    found = looked_up.join(versions, ["station_id", "ts"]).where(
        (F.col("known_from") <= F.col("requested_at")) & (F.col("valid_to").isNull() | (F.col("requested_at") < F.col("valid_to"))))
    past = found.groupBy("request_id").agg(
        F.avg(F.when(F.col("ts") > F.col("requested_at") - day, F.col("demand"))).alias("mean_24h"),
        F.max(F.when(F.col("ts") == F.col("target_ts") - day, F.col("demand"))).alias("lag_24"),
        F.max(F.when(F.col("ts") == F.col("target_ts") - week, F.col("demand"))).alias("lag_168"))
    return requests.join(latest_known(requests, versions), "request_id", "left").join(past, "request_id", "left").select(
        "request_id", "station_id", "requested_at", "target_ts", "last_ts", "last_demand", "mean_24h", "lag_24", "lag_168")


def demand_known_at_request(spark: SparkSession, root: str) -> DataFrame:
    """Past demand as it was known at each scoring request, so that models with lags learn from what they will be served."""
    ensure_checkpoint_dir(spark)
    return demand_known(target_hours(read_table(spark, root, "score_requests")), reading_versions(raw_feed(spark, root)))


def score_served(requests: DataFrame, rows: DataFrame, coefficients: list[float]) -> DataFrame:
    """Requests whose hour is among ``rows``, with the demand and two predictions of a linear model.

    ``served`` is predicted from the inputs sent (missing ones as 0),
    ``observed`` from the reading's own values, null if one of them is.
    """
    sent = req.align_requests(requests).select("request_id", gram.predict(coefficients, LINEAR_FEATURES).alias("served"))
    happened = rows.withColumn("hour", F.hour("ts")).select(
        "station_id", F.col("ts").alias("target_ts"), "split", "demand", gram.predict(coefficients, LINEAR_FEATURES).alias("observed"))
    return target_hours(requests).join(happened, ["station_id", "target_ts"]).join(sent, "request_id")


def accuracy_by_week(scored: DataFrame) -> DataFrame:
    """Errors of scored requests per week of their hour; weeks start on Monday."""
    served, observed = F.col("served") - F.col("demand"), F.col("observed") - F.col("demand")
    return scored.groupBy(F.date_sub(F.to_date("target_ts"), F.weekday("target_ts")).alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(served * served)).alias("rmse_served"), F.avg(F.abs(served)).alias("mae_served"),
        F.avg(served).alias("bias_served"), F.try_divide(100 * F.avg(F.abs(served)), F.avg("demand")).alias("mae_pct"),
        F.sqrt(F.avg(observed * observed)).alias("rmse_observed"))


def served_forecast_accuracy(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Weekly errors of the linear demand model as served, beside its errors on what was measured.

    Where only the served errors are high, the inputs are at fault. The scored
    requests are written to ``output`` (default: a fresh folder under the
    checkpoint root).
    """
    path = output or scratch_path(spark, "served-forecasts")
    rows = split_rows(spark, root, ["station_id", "ts", "demand", *MEASURES])
    train = rows.where(F.col("split") == "train").dropna(subset=MEASURES).withColumn("hour", F.hour("ts").cast("double"))
    model = mdl.pipeline(mdl.linear(), LINEAR_FEATURES).fit(train.withColumn("label", F.col("demand").cast("double")))
    coefficients = [c for _, c in mdl.linear_coefficients(model, LINEAR_FEATURES)]
    score_served(read_table(spark, root, "score_requests"), rows.where(F.col("split") != "train"), coefficients).write.mode(
        "overwrite").parquet(path)
    return accuracy_by_week(spark.read.parquet(path))


def distribution_distance(values: DataFrame) -> DataFrame:
    """Counts, means and the Kolmogorov-Smirnov distance of two samples per input.

    ``values`` has ``input``, ``value`` (not null) and ``sent``: true for
    requests, false for training rows. Equal values are counted first; the two
    distribution functions then differ by one running sum over those counts,
    split into value ranges so that no task sorts a whole input.
    """
    sent = F.col("sent").cast("long")
    counts = (values.groupBy("input", "value").agg(F.sum(1 - sent).alias("a"), F.sum(sent).alias("b"))).checkpoint()
    totals = counts.groupBy("input").agg(
        F.sum("a").alias("n_train"), F.sum("b").alias("n_requests"),
        F.try_divide(F.sum(F.col("value") * F.col("a")), F.sum("a")).alias("mean_train"),
        F.try_divide(F.sum(F.col("value") * F.col("b")), F.sum("b")).alias("mean_requests"))
    step = counts.join(F.broadcast(totals.select("input", "n_train", "n_requests")), "input").withColumn(  # a row per input
        "step", F.try_divide("a", "n_train") - F.try_divide("b", "n_requests"))
    ahead = running_sum(step, "step", ["value"], quantile_buckets(counts, "value"), ["input"], out="ahead")
    ks = ahead.groupBy("input").agg(F.max(F.when(F.col("step").isNotNull(), F.abs("ahead"))).alias("ks"))
    return totals.join(ks, "input")


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each model input in the scoring requests against the training rows.

    Missing values and payload values that are no numbers are left out on both
    sides. An input without any value keeps its row, with null means.
    """
    ensure_checkpoint_dir(spark)

    def long(df: DataFrame, sent: bool) -> DataFrame:
        typed = df.select(*[F.col(f).cast("double").alias(f) for f in req.SCORING_FEATURES])
        return typed.unpivot([], req.SCORING_FEATURES, "input", "value").where(F.col("value").isNotNull()).withColumn(
            "sent", F.lit(sent))

    train = split_rows(spark, root, ["station_id", "ts", *MEASURES, "season", "holiday", "functioning"]).where(
        F.col("split") == "train").withColumns(scoring_columns())
    requests = req.request_inputs(read_table(spark, root, "score_requests"))
    found = distribution_distance(long(train, False).unionByName(long(requests, True)))
    inputs = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in req.SCORING_FEATURES])).alias("input"))
    return inputs.join(found, "input", "left").select(
        "input", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
        "mean_train", "mean_requests", "ks")


# Valid requests, once each, with their payload as JSON.
_REQUESTS = """
r AS (SELECT * FROM (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
                     FROM (SELECT DISTINCT request_id, station_id, requested_at, payload FROM score_requests))
      WHERE json_type(j) = 'OBJECT')"""

# Requests with the hour they ask about.
_TARGETS = _REQUESTS + """,
h AS (SELECT *, TRY_CAST(json_extract_string(j, '$.hour') AS DOUBLE) AS hour FROM r),
c AS (SELECT h.*, t.ts AS target_ts
      FROM h LEFT JOIN (SELECT request_id, unnest(generate_series(
                          date_trunc('hour', requested_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                          requested_at + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS ts FROM h) t
        ON t.request_id = h.request_id AND hour(t.ts) = h.hour)"""

REQUEST_OUTCOMES_SQL = readings_sql("WITH" + _TARGETS + """
SELECT c.request_id, c.station_id, requested_at, target_ts, demand, x.ts IS NOT NULL AS found
FROM c LEFT JOIN current_readings x ON x.station_id = c.station_id AND x.ts = c.target_ts""")

# The inputs that are no weather measure, from a reading.
_DERIVED = {
    "hour": "hour(ts)", "year": "year(ts)", "month": "month(ts)", "weekday": "isodow(ts) - 1",
    "season_code": "CASE season WHEN 'Autumn' THEN 0 WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Winter' THEN 3 END",
    "holiday_code": "CASE WHEN holiday THEN 0 WHEN NOT holiday THEN 1 END",
    "functioning_code": "CASE WHEN functioning THEN 1 WHEN NOT functioning THEN 0 END",
}

INPUT_DRIFT_SQL = readings_sql("WITH" + _REQUESTS + """,
train AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY ts, station_id) - 1 AS pos, count(*) OVER () AS n FROM model_rows)
          WHERE pos < floor(n * CAST(0.7 AS DOUBLE))),
v AS (""" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS input, CAST({_DERIVED.get(f, f)} AS DOUBLE) AS x, 0 AS sent FROM train
UNION ALL SELECT '{f}', TRY_CAST(json_extract_string(j, '$.{f}') AS DOUBLE), 1 FROM r""" for f in req.SCORING_FEATURES) + """),
n AS (SELECT input, count(x) FILTER (WHERE sent = 0) AS n_train, count(x) FILTER (WHERE sent = 1) AS n_requests,
             avg(x) FILTER (WHERE sent = 0) AS mean_train, avg(x) FILTER (WHERE sent = 1) AS mean_requests FROM v GROUP BY input),
c AS (SELECT DISTINCT input, x, count(*) FILTER (WHERE sent = 0) OVER w AS a, count(*) FILTER (WHERE sent = 1) OVER w AS b
      FROM v WHERE x IS NOT NULL WINDOW w AS (PARTITION BY input ORDER BY x))
SELECT input, any_value(n_train), any_value(n_requests), any_value(mean_train), any_value(mean_requests),
       max(abs(a / nullif(n_train, 0) - b / nullif(n_requests, 0))) AS ks
FROM n LEFT JOIN c USING (input) GROUP BY input""")

# All lines known to a request, the latest per hour.
DEMAND_KNOWN_AT_REQUEST_SQL = "WITH" + _TARGETS + r""",
l AS (SELECT station_id, CAST(d AS TIMESTAMP) + to_hours(hour) AS ts, recorded_at, reading_id, CASE WHEN demand >= 0 THEN demand END AS demand
      FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}')
                                    THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d FROM bike_hourly)
      WHERE d IS NOT NULL AND hour BETWEEN 0 AND 23),
k AS (SELECT request_id, requested_at, target_ts, l.ts, arg_max(struct_pack(d := demand), (recorded_at, reading_id)).d AS demand
      FROM c JOIN l ON l.station_id = c.station_id AND l.ts <= requested_at AND recorded_at <= requested_at
      GROUP BY ALL)
SELECT c.request_id, any_value(c.station_id), any_value(c.requested_at), any_value(c.target_ts),
       max(k.ts) FILTER (WHERE demand IS NOT NULL), arg_max(demand, k.ts) FILTER (WHERE demand IS NOT NULL),
       avg(demand) FILTER (WHERE k.ts > k.requested_at - INTERVAL 24 HOURS),
       max(demand) FILTER (WHERE k.ts = k.target_ts - INTERVAL 24 HOURS),
       max(demand) FILTER (WHERE k.ts = k.target_ts - INTERVAL 168 HOURS)
FROM c LEFT JOIN k USING (request_id) GROUP BY c.request_id"""
