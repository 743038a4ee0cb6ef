import datetime as dt

from pyspark.sql import functions as F

from cyclestat.plans import readings as plans
from cyclestat.sources import uploads

HEADER = ("Date,Rented Bike Count,Hour,Temperature(°C),Humidity(%),Wind speed (m/s),Visibility (10m),"
          "Dew point temperature(°C),Solar Radiation (MJ/m2),Rainfall(mm),Snowfall (cm),Seasons,Holiday,Functioning Day")


def _files(spark, items):
    return spark.createDataFrame(
        [(i, name, None, dt.datetime(2018, 1, 1), data) for i, (name, data) in enumerate(items)],
        "file_id long, file_name string, declared_charset string, uploaded_at timestamp_ntz, content binary")


def test_charsets_lines_and_quarantine(spark):
    # Made-up upload files: one per charset, with NA, blank, repeated and cut-off lines.
    body = [HEADER, "01/12/2017,254,0,-5.2,37,2.2,2000,-17.6,0,0,0,Winter,No Holiday,Yes",
            "", "1/12/2017,NA,1,-5.5,38,0.8,2000,-17.6,0,0,0,Winter,No Holiday,Yes",
            "1/12/2017,NA,1,-5.5,38,0.8,2000,-17.6,0,0,0,Winter,No Holiday,Yes",
            "31/02/2018,1,2,0,0,0,0,0,0,0,0,Winter,No Holiday,Yes",
            "1/12/2017,x1,3,0,0,0,0,0,0,0,0,Winter,No Holiday,Yes",
            "1/12/2017,1,24,0,0,0,0,0,0,0,0,Winter,No Holiday,Yes",
            "1/12/2017,5,4,-1.0,40,1"]
    text = "\r\n".join(body)
    files = _files(spark, [("station_17_20171201.csv", text.encode("utf-8")),
                           ("station_18_20171201.csv", text.encode("gbk")),
                           ("station_19_20171201.csv", text.encode("latin-1"))])
    charsets = {r.file_id: r.charset for r in uploads.file_charsets(files).collect()}
    # The Latin-1 bytes of "°C" also decode as GBK, but then the header breaks, so windows-1252 is used.
    assert charsets == {0: "utf-8", 1: "gbk", 2: "cp1252"}
    rows, bad = uploads.ingest(files)
    got = rows.where("file_id = 0").orderBy("line_no").collect()
    assert [r.line_no for r in got] == [2, 4, 5]
    assert got[0].station_id == 17 and got[0].date == dt.date(2017, 12, 1) and got[0].demand == 254
    assert got[1].demand is None and got[1].temperature == -5.5
    reasons = {r.line_no: r.reason for r in bad.where("file_id = 0").collect()}
    assert reasons == {6: "bad_date", 7: "bad_number", 8: "bad_hour", 9: "field_count"}
    assert rows.count() == 9
    assert bad.where(F.col("reason").startswith("missing")).count() == 0


def test_header_lacking_a_column_rejects_the_file(spark):
    text = HEADER.replace(",Holiday", ",Holly") + "\n1/12/2017,1,0,0,0,0,0,0,0,0,0,Winter,No Holiday,Yes"
    rows, bad = uploads.ingest(_files(spark, [("station_5_x.csv", text.encode("utf-8"))]))
    assert rows.count() == 0
    assert bad.first().reason == "missing_column:holiday"


def test_real_uploads(spark, root, tmp_path):
    rows = plans.ingest_uploads(spark, root, str(tmp_path / "up"))
    assert rows.count() > 0
    assert rows.where(~F.col("hour").between(0, 23)).count() == 0
    bad = spark.read.parquet(str(tmp_path / "up" / "quarantine"))
    total_lines = rows.count() + bad.count()
    assert total_lines > 0
