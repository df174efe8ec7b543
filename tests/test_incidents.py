import datetime as dt

from roadcast.operators import covariates as cov
from roadcast.operators import incidents as inc
from roadcast.sources import counts_file
from roadcast.sources.schemas import INCIDENTS

# Made-up crash dates: padded, unpadded, padded with spaces, impossible, ISO and missing.
DATES = ["12/31/2018", "01/02/2019", "1/2/2019", " 12/31/2019 ", "01/01/2020", "04/01/2020", "02/30/2019",
         "2019-03-07", None]


def incidents_df(spark, dates=DATES):
    now = dt.datetime(2020, 1, 1)
    rows = [(i, d) + (None,) * 11 + (now,) for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, INCIDENTS)


def test_daily_counts_fixture(spark):
    got = sorted((str(r.ds), r.crashes) for r in inc.daily_crash_counts(incidents_df(spark)).collect())
    assert got == [("2019-01-02", 2), ("2019-12-31", 1), ("2020-01-01", 1)]


def test_rejects(spark):
    got = sorted((r.crash_id, r.crash_date) for r in inc.incident_date_rejects(incidents_df(spark)).collect())
    assert got == [(6, "02/30/2019"), (7, "2019-03-07"), (8, None)]


def test_counts_file_round_trip(spark, scratch):
    counts = inc.daily_crash_counts(incidents_df(spark))
    counts_file.write_daily_counts(counts, scratch + "/c")
    lines = [r.value for r in spark.read.text(scratch + "/c").collect()]
    assert lines == ["ds,ds,crashes", "2019-01-02,2019-01-02,2", "2019-12-31,2019-12-31,1", "2020-01-01,2020-01-01,1"]
    back = counts_file.read_daily_counts(spark, scratch + "/c")
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0


def test_covariate_replay(spark):
    weather = spark.createDataFrame(
        [(dt.date(2019, 1, 1) + dt.timedelta(days=i), i % 4, 0, 0, float(i), float(i)) for i in range(365)],
        "ds date, rain int, snow int, freezing int, visibility double, weather_score double")
    counts = spark.createDataFrame([(dt.date(2020, 3, 30), 7)], "ds date, crashes bigint")
    out = {str(r.ds): r for r in cov.daily_covariates(spark, weather, counts, "2019-01-01", "2020-03-31",
                                                      "2019-01-01").collect()}
    assert len(out) == 456
    # replay date -> day number in 2019
    for ds, src in [("2019-12-31", 364), ("2020-01-01", 0), ("2020-02-29", 59), ("2020-03-30", 89),
                    ("2020-03-31", 90)]:
        assert out[ds].visibility == float(src), ds
    assert out["2020-03-30"].crashes == 7 and out["2020-03-31"].crashes == 0
