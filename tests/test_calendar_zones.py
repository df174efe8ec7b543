import datetime as dt
import zoneinfo

import pytest
from pyspark.sql import functions as F

from roadcast.functions import calendar as cal

ZONES = ["Europe/London", "Australia/Sydney", "America/St_Johns", "Asia/Kolkata", "America/New_York"]


@pytest.mark.parametrize("tz", ZONES)
def test_elapsed_slots_follow_zone_rules(spark, tz):
    period = cal.ExportPeriod("P", "2019-03-01 00:00:00", "2020-03-01 00:00:00", 8800)
    n = cal.n_slots(period, tz)
    zone = zoneinfo.ZoneInfo(tz)
    origin = dt.datetime(2019, 3, 1).replace(tzinfo=zone).astimezone(dt.timezone.utc)
    want = {i: (origin + dt.timedelta(hours=i)).astimezone(zone).replace(tzinfo=None) for i in range(n)}
    slots = spark.range(n).select(F.col("id").cast("int").alias("slot"))
    got = {r.slot: r.ts for r in slots.select("slot", cal.slot_time(F.col("slot"), period, tz).alias("ts")).collect()}
    assert got == want
    spans = cal.day_spans(period, tz)
    assert sum(k for _, _, k in spans) == n
    for day, first, k in spans:
        assert all(want[i].date() == day for i in range(first, first + k))
