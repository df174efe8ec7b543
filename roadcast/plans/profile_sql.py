"""Plain SQL statements of the segment profile jobs, for checking the Spark jobs."""

from roadcast.plans.speed_sql import _HOURS, _PANEL
from roadcast.plans.weather_sql import _DATED

_SEGMENT_CRASHES = _DATED + r""",
segment_crashes AS (
    SELECT segment_id, ds, count(*) AS crashes FROM dated
    WHERE segment_id IS NOT NULL AND ds IS NOT NULL AND year(ds) >= 2019 AND ds < DATE '2020-04-01'
    GROUP BY 1, 2
)"""

SEGMENT_WEEKLY_PROFILE_SQL = "WITH " + _HOURS + r"""
SELECT segment_id, CAST(isodow(ts_local) AS INTEGER) AS weekday, CAST(hour(ts_local) AS INTEGER) AS hour,
       avg(speed) AS mean_speed, count(speed) AS n_hours
FROM hours GROUP BY 1, 2, 3
"""

SEGMENT_DAILY_CRASHES_SQL = "WITH " + _SEGMENT_CRASHES + r"""
SELECT segment_id, ds, crashes FROM segment_crashes
"""

SEGMENT_CRASH_SPEED_SQL = "WITH " + _PANEL + "," + _SEGMENT_CRASHES + r"""
SELECT p.segment_id, p.ds, p.split, p.y, CAST(coalesce(c.crashes, 0) AS BIGINT) AS crashes
FROM panel p LEFT JOIN segment_crashes c USING (segment_id, ds)
"""
