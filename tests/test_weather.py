import datetime as dt

from pyspark.sql import functions as F

from roadcast.operators import weather as wo
from roadcast.sources import weather_files
from roadcast.sources.schemas import WEATHER_REPORT_TEXT_FIELDS, WEATHER_REPORTS

# Made-up station reports: (obs_time, type, temp, precip, present_weather, visibility, gust, wind).
REPORTS = [
    ("2019-02-12T10:05:00", "FM-16", "30", "T", "-SN:03 BR:1", "1.50V", "", "8"),
    ("2019-02-12T10:51:00", "FM-15", "31s", "0.04s", "+SN:03 FZFG", "0.50", "22s", "11"),
    ("2019-02-12T11:51:00", "FM-15", "*", "", "RA:02 FU", "4.00", "", "0"),
    ("2019-02-12T12:10:00", "FM-16", "33", "0.10", "RA:02", "3.00", "", "5"),
    ("2019-02-12T12:51:00", "FM-15", "34", "0.20", "+RA:02 -SN:03", "2.00", "", "7"),
    ("2019-02-12T13:10:00", "FM-16", "35", "0.30", "+RA:02 -SN:03", "2.00", "", "6"),
    ("2019-02-12T13:51:00", "FM-15", "35", "0.10", "RA:02", "2.00", "", "6"),
    ("2019-02-12T15:51:00", "", "-2", "", "", "", "", ""),
    ("2019-02-12T23:59:00", "SOD", "99", "9.99", "+RA:02", "9.00", "99", "99"),
    ("2018-12-31T23:51:00", "FM-15", "40", "0.00", "", "10.00", "", "3"),
]

EXPECTED = {
    "2019-02-12 10:00:00": (30.5, 0.02, 1.0, 22.0, 9.5, 0, 3, 1, 1, 0, 1),
    "2019-02-12 11:00:00": (None, None, 4.0, None, 0.0, 2, 0, 0, 0, 1, 0),
    "2019-02-12 12:00:00": (33.5, 0.15, 2.5, None, 6.0, 3, 1, 0, 0, 0, 0),
    "2019-02-12 13:00:00": (35.0, 0.2, 2.0, None, 6.0, 2, 1, 0, 0, 0, 0),
    "2019-02-12 15:00:00": (-2.0, None, None, None, None, 0, 0, 0, 0, 0, 0),
}

COLS = ["temp", "precipitation", "visibility", "wind_gust", "wind_speed", "rain", "snow", "mist", "fog", "haze",
        "freezing"]


def reports_df(spark, rows=REPORTS, station="S1"):
    out = []
    for i, (t, typ, temp, precip, code, vis, gust, wind) in enumerate(rows):
        rec = {f: None for f in WEATHER_REPORT_TEXT_FIELDS}
        rec.update(station=station, obs_time=t, report_type=typ, temp=temp, precip=precip, present_weather=code,
                   visibility=vis, wind_gust=gust, wind_speed=wind)
        out.append(tuple(rec[f] for f in WEATHER_REPORT_TEXT_FIELDS) + (dt.datetime(2019, 3, 1) + dt.timedelta(seconds=i),))
    return spark.createDataFrame(out, WEATHER_REPORTS)


def as_dict(df):
    return {r.ds.strftime("%Y-%m-%d %H:%M:%S"): tuple(r[c] for c in COLS) for r in df.collect()}


def test_hourly_weather_fixture(spark):
    assert as_dict(wo.hourly_weather(reports_df(spark))) == EXPECTED


def test_intensity_ignores_row_order(spark):
    forward = as_dict(wo.hourly_weather(reports_df(spark)))
    backward = as_dict(wo.hourly_weather(reports_df(spark, list(reversed(REPORTS)))))
    assert forward == backward


def test_forward_fill_and_daily(spark):
    filled = wo.forward_fill(wo.hourly_weather(reports_df(spark)))
    rows = as_dict(filled)
    assert rows["2019-02-12 11:00:00"][:2] == (30.5, 0.02)
    assert all(v[3] == 22.0 for v in rows.values())
    assert "2019-02-12 14:00:00" not in rows
    again = wo.forward_fill(filled)
    assert again.exceptAll(filled).count() == 0
    daily = wo.daily_weather_covariates(filled).collect()
    assert len(daily) == 1
    d = daily[0]
    assert (d.visibility, d.rain, d.snow, d.freezing, d.weather_score) == (4.0, 3, 3, 1, 11.0)


def test_stations_never_share_values(spark):
    a = reports_df(spark, REPORTS[:2], "S1")
    b = reports_df(spark, [("2019-02-12T11:51:00", "FM-15", "", "", "", "", "", "")], "S2")
    filled = wo.forward_fill(wo.hourly_weather(a.unionByName(b)))
    s2 = filled.filter("station = 'S2'").first()
    assert s2.temp is None and s2.wind_gust is None


def test_rejects(spark):
    rows = [("2019-01-01T00:51:00", "FM-15", "M", "T", "", "1.2.3", "", "x9"),
            ("2019-01-01T01:51:00", "FM-15", "*", "0.5", "", "", "", "")]
    got = sorted((r.field, r.raw) for r in wo.weather_report_rejects(reports_df(spark, rows)).collect())
    assert got == [("temp", "M"), ("visibility", "1.2.3"), ("wind_speed", "x9")]


def test_hourly_files_round_trip(spark, scratch):
    hourly = wo.hourly_weather(reports_df(spark))
    weather_files.write_hourly_weather(hourly, scratch + "/w")
    lines = [r.value for r in spark.read.text(scratch + "/w/station=S1").collect()]
    assert lines[0] == "2019-02-12 10:00:00,30.50,0.02,1.00,22.00,9.50,0,3,1,1,0,1"
    assert lines[1] == "2019-02-12 11:00:00,NaN,NaN,4.00,NaN,0.00,2,0,0,0,1,0"
    assert lines == sorted(lines)
    back = weather_files.read_hourly_weather(spark, scratch + "/w")
    assert back.select(*hourly.columns).exceptAll(hourly).count() == 0
    assert hourly.exceptAll(back.select(*hourly.columns)).count() == 0


def brute_level(reports, token):
    """The intensity rule read literally, by checking every pair of reports."""
    having = [(t, code) for t, code in reports if token in code]
    if not having:
        return 0
    plain = [t for t, c in having if "-" not in c and "+" not in c]
    mixed = [t for t, c in having if "-" in c and "+" in c]
    if any(p < m for p in plain for m in mixed):
        return 3
    return max(1 if "-" in c else 3 if "+" in c else 2 for _, c in having)


def test_intensity_rule_against_brute_force(spark):
    import random
    rng = random.Random(11)
    # Made-up present-weather codes mixing light, heavy and unsigned rain and snow.
    codes = ["", "RA", "-RA", "+RA", "+RA -SN", "-RA +SN", "SN", "RA SN", "+SN", "BR", "-SN BR", "RA:02 |RA |"]
    rows, expected = [], {}
    for h in range(300):
        hour = f"2019-05-{1 + h // 24:02d}T{h % 24:02d}"
        reports = []
        for _ in range(rng.randint(1, 6)):
            t = f"{hour}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}"
            reports.append((t, rng.choice(codes)))
        for t, code in reports:
            rows.append((t, "FM-15", "50", "", code, "10", "", "5"))
        expected[hour.replace("T", " ") + ":00:00"] = (brute_level(reports, "RA"), brute_level(reports, "SN"))
    got = {r.ds.strftime("%Y-%m-%d %H:%M:%S"): (r.rain, r.snow) for r in wo.hourly_weather(reports_df(spark, rows)).collect()}
    assert got == expected
