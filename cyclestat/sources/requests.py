"""Scoring requests: JSON payloads to the 15 model inputs in training order.

A payload is parsed once into a string map on the executors (``from_json``),
so a malformed or non-object payload becomes null and goes to quarantine, as
does one with single quotes or with text after the object.
Inputs are read by exact key; numbers and decimal text become doubles, and
an absent, null or other input becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 15 model inputs, in the order the model expects them.
SCORING_FEATURES = ["hour", "temperature", "humidity", "wind", "visibility", "dew_point", "solar", "rain", "snow",
                    "year", "month", "weekday", "season_code", "holiday_code", "functioning_code"]


# Decimal numbers; casts alone would also take "5d", "NaN" and "Infinity".
DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _parsed(requests: DataFrame) -> DataFrame:
    unique = requests.dropDuplicates(["request_id"])  # a retried request repeats all its values
    strict = {"allowSingleQuotes": "false"}
    # The parser stops after the first value; as the only element of a list, text after it makes the list invalid.
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<map<string,string>>", strict)
    whole = F.col("payload").rlike(r"^\s*\{[\s\S]*\}\s*$") & (F.size(alone) == 1)
    return unique.withColumn("_m", F.when(whole, F.get(alone, F.lit(0))))


def _number(name: str) -> Column:
    """The input as a double; null if it is absent, null or not a decimal number."""
    value = F.col("_m")[name]
    return F.when(value.rlike(DECIMAL), value.try_cast("double"))


def request_inputs(requests: DataFrame, features: list[str] = SCORING_FEATURES) -> DataFrame:
    """One row per valid request with its inputs as sent: what is missing or no number stays null."""
    p = _parsed(requests).where(F.col("_m").isNotNull())
    return p.select("request_id", "station_id", "requested_at", *[_number(f).alias(f) for f in features])


def align_requests(requests: DataFrame, features: list[str] = SCORING_FEATURES) -> DataFrame:
    """One row per valid request: the inputs in order, n_missing and n_extra."""
    p = _parsed(requests).where(F.col("_m").isNotNull())
    m = F.col("_m")
    values = {f: F.coalesce(_number(f), F.lit(0.0)) for f in features}
    missing = [(~F.map_contains_key(m, f) | m[f].isNull()).cast("int") for f in features]
    known = F.array(*[F.lit(f) for f in features])
    extra = F.size(F.filter(F.map_keys(m), lambda k: ~F.array_contains(known, k)))
    return p.select("request_id", "station_id", "requested_at", *[v.alias(f) for f, v in values.items()],
                    sum(missing[1:], missing[0]).cast("int").alias("n_missing"), extra.cast("int").alias("n_extra"))


def quarantined_requests(requests: DataFrame) -> DataFrame:
    """Requests whose payload is not a JSON object, with the raw payload."""
    p = _parsed(requests).where(F.col("_m").isNull())
    return p.select("request_id", "payload", F.lit("not_a_json_object").alias("reason"))


def _json_value(key: str) -> str:
    return f"""coalesce(TRY_CAST(json_extract_string(j, '$."{key}"') AS DOUBLE), 0.0) AS {key}"""


def _json_missing(key: str) -> str:
    return f"""CAST(coalesce(json_type(j, '$."{key}"'), 'NULL') = 'NULL' AS INTEGER)"""


# DuckDB form of the aligned requests over a view named score_requests.
ALIGNED_REQUESTS_SQL = f"""
WITH u AS (SELECT DISTINCT request_id, station_id, requested_at, payload FROM score_requests),
p AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM u),
o AS (SELECT * FROM p WHERE json_type(j) = 'OBJECT')
SELECT request_id, station_id, requested_at, {', '.join(_json_value(f) for f in SCORING_FEATURES)},
       CAST({' + '.join(_json_missing(f) for f in SCORING_FEATURES)} AS INTEGER) AS n_missing,
       CAST(len(list_filter(json_keys(j), lambda k: NOT list_contains({SCORING_FEATURES}, k))) AS INTEGER) AS n_extra
FROM o"""
