"""Plain SQL statements of the weather, collision and covariate queries, for checking
the Spark jobs (DuckDB SQL over the raw tables registered under their names)."""

_CLEAN = r"""
kept AS (
    SELECT *, TRY_CAST(substr(obs_time, 1, 13) || ':00:00' AS TIMESTAMP) AS hour
    FROM weather_reports
    WHERE starts_with(obs_time, '2019') AND NOT coalesce(starts_with(report_type, 'SO'), false)
),
clean AS (
    SELECT station, obs_time, hour, report_type, present_weather,
           CASE WHEN temp = '' OR contains(temp, '*') THEN NULL
                ELSE TRY_CAST(regexp_replace(temp, '[A-Za-z]', '', 'g') AS DOUBLE) END AS temp,
           CASE WHEN precip = '' THEN NULL WHEN contains(precip, 'T') THEN 0.0
                ELSE TRY_CAST(regexp_replace(precip, '[A-Za-z]', '', 'g') AS DOUBLE) END AS precip,
           CASE WHEN visibility = '' THEN NULL
                ELSE TRY_CAST(regexp_replace(visibility, '[A-Za-z]', '', 'g') AS DOUBLE) END AS visibility,
           CASE WHEN wind_gust = '' THEN NULL ELSE TRY_CAST(replace(wind_gust, 's', '') AS DOUBLE) END AS wind_gust,
           CASE WHEN wind_speed = '' THEN NULL ELSE TRY_CAST(replace(wind_speed, 's', '') AS DOUBLE) END AS wind_speed,
           CASE WHEN NOT contains(coalesce(present_weather, ''), 'RA') THEN 0
                WHEN contains(present_weather, '-') THEN 1 WHEN contains(present_weather, '+') THEN 3 ELSE 2 END AS rain,
           CASE WHEN NOT contains(coalesce(present_weather, ''), 'SN') THEN 0
                WHEN contains(present_weather, '-') THEN 1 WHEN contains(present_weather, '+') THEN 3 ELSE 2 END AS snow,
           CAST(contains(coalesce(present_weather, ''), 'BR') AS INTEGER) AS mist,
           CAST(contains(coalesce(present_weather, ''), 'FG') AS INTEGER) AS fog,
           CAST(contains(coalesce(present_weather, ''), 'HZ') OR contains(coalesce(present_weather, ''), 'FU') AS INTEGER) AS haze,
           CAST(contains(coalesce(present_weather, ''), 'FZ') AS INTEGER) AS freezing
    FROM kept WHERE hour IS NOT NULL
)"""

_HOURLY = _CLEAN + r""",
signs AS (
    SELECT *, coalesce(present_weather, '') AS code,
           contains(coalesce(present_weather, ''), '-') AS minus,
           contains(coalesce(present_weather, ''), '+') AS plus
    FROM clean
),
agg AS (
    SELECT station, hour AS ds,
           CAST(round(CAST(avg(temp) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS temp,
           CAST(round(CAST(avg(precip) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS precipitation,
           CAST(round(CAST(avg(visibility) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS visibility,
           CAST(round(CAST(avg(wind_gust) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS wind_gust,
           CAST(round(CAST(avg(wind_speed) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS wind_speed,
           min(obs_time) FILTER (WHERE contains(code, 'RA') AND NOT minus AND NOT plus) AS ra_plain,
           max(obs_time) FILTER (WHERE contains(code, 'RA') AND minus AND plus) AS ra_mixed,
           max(rain) AS ra_max,
           min(obs_time) FILTER (WHERE contains(code, 'SN') AND NOT minus AND NOT plus) AS sn_plain,
           max(obs_time) FILTER (WHERE contains(code, 'SN') AND minus AND plus) AS sn_mixed,
           max(snow) AS sn_max,
           max(mist) AS mist, max(fog) AS fog, max(haze) AS haze, max(freezing) AS freezing
    FROM signs GROUP BY 1, 2
),
hourly AS (
    SELECT station, ds, temp, precipitation, visibility, wind_gust, wind_speed,
           CAST(CASE WHEN ra_plain < ra_mixed THEN 3 ELSE coalesce(ra_max, 0) END AS INTEGER) AS rain,
           CAST(CASE WHEN sn_plain < sn_mixed THEN 3 ELSE coalesce(sn_max, 0) END AS INTEGER) AS snow,
           CAST(mist AS INTEGER) AS mist, CAST(fog AS INTEGER) AS fog,
           CAST(haze AS INTEGER) AS haze, CAST(freezing AS INTEGER) AS freezing
    FROM agg
),
filled AS (
    SELECT station, ds,
           last_value(temp IGNORE NULLS) OVER w AS temp,
           last_value(precipitation IGNORE NULLS) OVER w AS precipitation,
           last_value(visibility IGNORE NULLS) OVER w AS visibility,
           last_value(wind_gust IGNORE NULLS) OVER w AS wind_gust,
           last_value(wind_speed IGNORE NULLS) OVER w AS wind_speed,
           rain, snow, mist, fog, haze, freezing
    FROM hourly
    WINDOW w AS (PARTITION BY station ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
daily_weather AS (
    SELECT station, CAST(ds AS DATE) AS ds, max(visibility) AS visibility, max(rain) AS rain,
           max(snow) AS snow, max(freezing) AS freezing,
           coalesce(max(visibility), 0) + coalesce(max(rain), 0) + coalesce(max(snow), 0)
               + coalesce(max(freezing), 0) AS weather_score
    FROM filled GROUP BY 1, 2
)"""

_DATED = r"""
stripped AS (
    SELECT crash_id, crash_date, segment_id, regexp_replace(crash_date, '^\s+|\s+$', '', 'g') AS t FROM incidents
),
dated AS (
    SELECT crash_id, crash_date, segment_id,
           CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END AS ds
    FROM stripped
),
counts AS (
    SELECT ds, count(*) AS crashes FROM dated
    WHERE ds IS NOT NULL AND year(ds) >= 2019 AND ds < DATE '2020-04-01'
    GROUP BY 1
)"""

CLEAN_WEATHER_REPORTS_SQL = "WITH " + _CLEAN + r"""
SELECT station, obs_time, hour, report_type, temp, precip, visibility, wind_gust, wind_speed,
       CAST(rain AS INTEGER) AS rain, CAST(snow AS INTEGER) AS snow, mist, fog, haze, freezing
FROM clean
"""

WEATHER_REPORT_REJECTS_SQL = "WITH " + _CLEAN.replace(
    "SELECT station, obs_time, hour, report_type, present_weather,",
    "SELECT station, obs_time, hour, report_type, present_weather, "
    "kept.temp AS raw_temp, kept.precip AS raw_precip, kept.visibility AS raw_visibility, "
    "kept.wind_speed AS raw_wind_speed, kept.wind_gust AS raw_wind_gust,") + r"""
SELECT station, obs_time, field, raw FROM (
    SELECT station, obs_time, 'temp' AS field, raw_temp AS raw, temp AS v FROM clean
    UNION ALL SELECT station, obs_time, 'precip', raw_precip, precip FROM clean
    UNION ALL SELECT station, obs_time, 'visibility', raw_visibility, visibility FROM clean
    UNION ALL SELECT station, obs_time, 'wind_speed', raw_wind_speed, wind_speed FROM clean
    UNION ALL SELECT station, obs_time, 'wind_gust', raw_wind_gust, wind_gust FROM clean
)
WHERE raw IS NOT NULL AND raw <> '' AND v IS NULL
  AND NOT (field = 'temp' AND contains(raw, '*'))
  AND NOT (field = 'precip' AND contains(raw, 'T'))
"""

HOURLY_WEATHER_SQL = "WITH " + _HOURLY + r"""
SELECT * FROM hourly
"""

HOURLY_WEATHER_FILLED_SQL = "WITH " + _HOURLY + r"""
SELECT * FROM filled
"""

DAILY_WEATHER_COVARIATES_SQL = "WITH " + _HOURLY + r"""
SELECT * FROM daily_weather
"""

DAILY_CRASH_COUNTS_SQL = "WITH " + _DATED + r"""
SELECT ds, crashes FROM counts
"""

INCIDENT_DATE_REJECTS_SQL = "WITH " + _DATED + r"""
SELECT crash_id, crash_date FROM dated WHERE ds IS NULL
"""

_COVARIATES = _HOURLY + "," + _DATED + r""",
modelling_days AS (
    SELECT CAST(d AS DATE) AS ds FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-03-31', INTERVAL 1 DAY) g(d)
),
covariates AS (
    SELECT m.ds, w.rain, w.snow, w.freezing, w.visibility, w.weather_score,
           CAST(coalesce(c.crashes, 0) AS BIGINT) AS crashes
    FROM modelling_days m
    LEFT JOIN daily_weather w
        ON w.station = 'ZZW00010001'
       AND w.ds = DATE '2019-01-01' + CAST(datediff('day', DATE '2019-01-01', m.ds) % 365 AS INTEGER)
    LEFT JOIN counts c ON c.ds = m.ds
)"""

DAILY_COVARIATES_SQL = "WITH " + _COVARIATES + r"""
SELECT ds, rain, snow, freezing, visibility, weather_score, crashes FROM covariates
"""
