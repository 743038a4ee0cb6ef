"""Uploaded CSV files of one station's hourly readings to typed rows.

Each file is decoded with the first charset that decodes every byte (UTF-8,
then GBK, then windows-1252, else Latin-1, which accepts any byte), skipping
a charset whose decoding garbles the header. Spark's
``decode`` replaces bad bytes silently, so this one step is a vectorised
pandas UDF over the file contents; everything after it (splitting lines,
mapping headers, parsing fields, routing bad lines) is Spark expressions, one
row per line, so large uploads spread over the cluster like any table.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cyclestat.functions.columns import parse_day_first

# Ship this module's UDF code with the task, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Charsets tried in order; Latin-1 decodes any byte and comes last.
CHARSETS = ["utf-8", "gbk", "cp1252"]
FALLBACK = "latin-1"

# The 14 known header names, in file order, with the output column of each.
HEADER = [("Date", "date"), ("Rented Bike Count", "demand"), ("Hour", "hour"), ("Temperature(°C)", "temperature"),
          ("Humidity(%)", "humidity"), ("Wind speed (m/s)", "wind"), ("Visibility (10m)", "visibility"),
          ("Dew point temperature(°C)", "dew_point"), ("Solar Radiation (MJ/m2)", "solar"),
          ("Rainfall(mm)", "rain"), ("Snowfall (cm)", "snow"), ("Seasons", "season"), ("Holiday", "holiday"),
          ("Functioning Day", "functioning")]
NUMERIC = ["demand", "hour", "temperature", "humidity", "wind", "visibility", "dew_point", "solar", "rain", "snow"]
TEXT = ["season", "holiday", "functioning"]
NULL_TOKENS = ["", "NA"]

OUTPUT = ["file_id", "line_no", "station_id", "date", "hour", "demand", "temperature", "humidity", "wind",
          "visibility", "dew_point", "solar", "rain", "snow", "season", "holiday", "functioning"]


def header_key(name: str) -> str:
    """Only ASCII letters and digits, lower case: how header names are compared."""
    return "".join(ch for ch in name.lower() if ch.isascii() and ch.isalnum())


def header_maps(text: str) -> bool:
    """Whether the first line names all 14 known columns."""
    first = text.split("\n", 1)[0].rstrip("\r")
    keys = {header_key(name) for name in first.split(",")}
    return all(header_key(name) in keys for name, _ in HEADER)


def _decode_one(data: bytes | None) -> tuple[str | None, str | None]:
    """Decode with the first charset, in order, that decodes every byte and
    yields a complete header; else with the first that decodes every byte.

    Bytes such as B0 43 (a Latin-1 "°C") also form one GBK character, which
    would swallow the "C" of a header name, so the header decides between
    charsets that all decode.
    """
    if data is None:
        return None, None
    first = None
    for cs in [*CHARSETS, FALLBACK]:
        try:
            text = data.decode(cs)
        except UnicodeDecodeError:
            continue
        if header_maps(text):
            return text, cs
        first = first or (text, cs)
    return first


@pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("charset", T.StringType())]))
def decode_content(content: pd.Series) -> pd.DataFrame:
    decoded = [_decode_one(None if v is None else bytes(v)) for v in content]
    return pd.DataFrame(decoded, columns=["text", "charset"], index=content.index)


def _lines(files: DataFrame) -> DataFrame:
    """One row per line: file_id, line_no (1 = header, blank lines counted), text."""
    decoded = files.withColumn("_d", decode_content("content")).select(
        "file_id", "file_name", F.col("_d.charset").alias("charset"), F.col("_d.text").alias("_text"))
    return decoded.select("file_id", "file_name", "charset",
                          F.posexplode(F.split(F.col("_text"), "\r?\n")).alias("_pos", "line")).select(
        "file_id", "file_name", "charset", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def _header_positions(lines: DataFrame) -> DataFrame:
    """Per file: the 0-based field index of each known column (null when absent)."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_id", F.posexplode(F.split("line", ",")).alias("_i", "_name"))
    key = F.regexp_replace(F.lower(F.col("_name")), "[^a-z0-9]", "")
    known = F.create_map(*[x for name, col in HEADER for x in (F.lit(header_key(name)), F.lit(col))])
    mapped = header.select("file_id", known[key].alias("column"), "_i").where(F.col("column").isNotNull())
    first = mapped.groupBy("file_id", "column").agg(F.min("_i").alias("_i"))
    wide = first.groupBy("file_id").pivot("column", [c for _, c in HEADER]).agg(F.first("_i"))
    return wide


def _parse(lines: DataFrame) -> DataFrame:
    """Data lines with typed fields and the first failing rule (``reason``)."""
    pos = _header_positions(lines)
    cols = [c for _, c in HEADER]
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    pos = pos.select("file_id", *[F.col(c).alias(f"_p_{c}") for c in cols], missing.alias("_missing"))
    data = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    j = data.join(pos, "file_id", "left")
    fields = F.split(F.regexp_replace("line", "\r$", ""), ",")
    j = j.withColumn("_f", fields)

    def raw(c: str):
        v = F.trim(F.get(F.col("_f"), F.col(f"_p_{c}")))
        return F.when(~v.isin(*NULL_TOKENS), v)

    parsed = {c: raw(c).try_cast("double") for c in NUMERIC}
    bad_number = None
    for c in NUMERIC:
        cond = raw(c).isNotNull() & parsed[c].isNull()
        bad_number = cond if bad_number is None else bad_number | cond
    day = parse_day_first(raw("date"))
    hour = parsed["hour"]
    reason = (F.when(F.col("_missing").isNull(), F.lit("no_header"))
              .when(F.size("_missing") > 0, F.concat(F.lit("missing_column:"), F.array_join("_missing", ",")))
              .when(F.size("_f") != len(HEADER), F.lit("field_count"))
              .when(day.isNull(), F.lit("bad_date"))
              .when(bad_number, F.lit("bad_number"))
              .when(hour.isNull() | (hour < 0) | (hour > 23) | (hour != F.floor(hour)), F.lit("bad_hour")))
    station = F.regexp_extract("file_name", r"station_(\d+)", 1)
    return j.select(
        "file_id", "line_no", F.when(station != "", station.cast("long")).alias("station_id"),
        day.alias("date"), hour.cast("int").alias("hour"), parsed["demand"].cast("long").alias("demand"),
        *[parsed[c].alias(c) for c in NUMERIC if c not in ("demand", "hour")],
        *[raw(c).alias(c) for c in TEXT], reason.alias("reason"), "line")


def ingest(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): typed hourly rows, and bad lines with file_id, line_no and reason.

    A file whose header lacks a known column is rejected whole: each of its
    lines is quarantined with reason ``missing_column:<names>``.
    """
    parsed = _parse(_lines(files)).persist()
    rows = parsed.where(F.col("reason").isNull()).select(*OUTPUT)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")
    return rows, bad


def file_charsets(files: DataFrame) -> DataFrame:
    """The charset each file was decoded with (a side report)."""
    return files.select("file_id", "file_name", "declared_charset",
                        decode_content("content")["charset"].alias("charset"))


def write_ingested(rows: DataFrame, bad: DataFrame, path: str) -> str:
    """Write parsed rows and quarantined lines as two tables under ``path``."""
    rows.write.mode("overwrite").parquet(f"{path}/rows")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    return path
