"""Plain SQL statements of the feature panel and the allow-list extracts, for checking
the Spark jobs (DuckDB SQL over the raw tables registered under their names)."""

from roadcast.plans.speed_sql import _ENTRIES, _LINES, _PANEL
from roadcast.plans.weather_sql import _COVARIATES

_LISTED = _ENTRIES + r""",
listed AS (SELECT DISTINCT segment_id FROM entries WHERE list_name = 'validation')"""

DAILY_FEATURE_PANEL_SQL = "WITH " + _PANEL + "," + _COVARIATES + r"""
SELECT p.segment_id, p.ds, p.split, p.y, c.rain, c.snow, c.freezing, c.visibility, c.crashes
FROM panel p LEFT JOIN covariates c USING (ds)
"""

SPEED_EXTRACT_VALIDATION_SQL = "WITH " + _LINES + "," + _LISTED + r"""
SELECT a.segment_id, a.start_id, a.end_id, a.speeds AS speeds_2019, b.speeds AS speeds_2020
FROM parsed a JOIN parsed b ON a.segment_id = b.segment_id
WHERE a.period = '2019' AND b.period = '2020Q1' AND a.segment_id IN (SELECT segment_id FROM listed)
"""

EXTRACT_DAILY_PANEL_SQL = "WITH " + _PANEL + "," + _LISTED + r"""
SELECT segment_id, ds, split, y FROM panel WHERE segment_id IN (SELECT segment_id FROM listed)
"""
