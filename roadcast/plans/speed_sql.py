"""Plain SQL statements of the speed queries, for checking the Spark jobs.

Each constant states in DuckDB SQL, over the raw tables registered as views under their
names, what the speed job of the same name returns.  They share the line rules and the
hour calendar (America/New_York, elapsed hours) through the common table expressions
below.  They are independent statements of the semantics, not how the jobs run.
"""

# Line classification and parsing, shared by all speed statements.
_LINES = r"""
parts AS (
    SELECT period, line, string_split(line, chr(9)) AS p FROM speed_exports
),
classified AS (
    SELECT period, line,
           len(p) - 1 AS tabs,
           string_split(p[1], ',') AS ids,
           p[2] AS body,
           len(string_split(p[2], ',')) AS n_values,
           CASE period WHEN '2019' THEN 8760 WHEN '2020Q1' THEN 2184 END AS expected
    FROM parts
),
lines AS (
    SELECT *,
           CASE WHEN tabs <> 1 THEN 'no_tab'
                WHEN len(ids) <> 2 OR ids[1] = '' OR ids[2] = '' THEN 'bad_ids'
                WHEN expected IS NULL OR n_values <> expected THEN 'value_count'
           END AS reason
    FROM classified
),
parsed AS (
    SELECT period,
           ids[1] || '-' || ids[2] AS segment_id,
           ids[1] AS start_id,
           ids[2] AS end_id,
           string_split(body, ',') AS texts,
           list_transform(string_split(body, ','),
                          lambda x: CASE WHEN regexp_matches(x, '[A-Za-z]') THEN NULL
                                    ELSE TRY_CAST(x AS DOUBLE) END) AS speeds
    FROM lines
    WHERE reason IS NULL
)"""

# Hour slots of each line on the elapsed clock: slot i is i hours after the local period start.
_HOURS = _LINES + r""",
bounds AS (
    SELECT '2019' AS period,
           timezone('America/New_York', TIMESTAMP '2019-01-01 00:00:00') AS start_at,
           timezone('America/New_York', TIMESTAMP '2020-01-01 00:00:00') AS end_at
    UNION ALL
    SELECT '2020Q1',
           timezone('America/New_York', TIMESTAMP '2020-01-01 00:00:00'),
           timezone('America/New_York', TIMESTAMP '2020-04-01 00:00:00')
),
slots AS (
    SELECT segment_id, period, unnest(speeds) AS speed, generate_subscripts(speeds, 1) - 1 AS slot
    FROM parsed
),
hours AS (
    SELECT s.segment_id, s.period, CAST(s.slot AS INTEGER) AS slot,
           timezone('America/New_York', b.start_at + s.slot * INTERVAL 1 HOUR) AS ts_local,
           s.speed
    FROM slots s JOIN bounds b USING (period)
    WHERE b.start_at + s.slot * INTERVAL 1 HOUR < b.end_at
)"""

_PANEL = _HOURS + r""",
daily AS (
    SELECT segment_id, CAST(ts_local AS DATE) AS ds, avg(speed) AS y, count(speed) AS n_hours
    FROM hours GROUP BY 1, 2
),
matched AS (
    SELECT segment_id FROM parsed GROUP BY segment_id
    HAVING count(*) FILTER (WHERE period = '2019') > 0 AND count(*) FILTER (WHERE period = '2020Q1') > 0
),
days AS (
    SELECT CAST(d AS DATE) AS ds
    FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-03-31', INTERVAL 1 DAY) t(d)
),
panel AS (
    SELECT m.segment_id, d.ds,
           CASE WHEN d.ds < DATE '2020-01-01' THEN 'train' ELSE 'test' END AS split,
           daily.y
    FROM matched m CROSS JOIN days d
    LEFT JOIN daily ON daily.segment_id = m.segment_id AND daily.ds = d.ds
)"""

_WEEKDAY_TREND = _PANEL + r""",
tr AS (
    SELECT *, datediff('day', DATE '2019-01-01', ds) AS t, dayofweek(ds) AS w,
           (split = 'train' AND y IS NOT NULL) AS fit
    FROM panel
),
wk AS (
    SELECT segment_id, w, avg(t) FILTER (WHERE fit) AS tbar, avg(y) FILTER (WHERE fit) AS ybar
    FROM tr GROUP BY 1, 2
),
slope AS (
    SELECT segment_id,
           sum((t - tbar) * (y - ybar)) FILTER (WHERE fit) AS num,
           sum((t - tbar) * (t - tbar)) FILTER (WHERE fit) AS den
    FROM tr JOIN wk USING (segment_id, w) GROUP BY 1
),
forecast AS (
    SELECT tr.segment_id, tr.ds, tr.split, tr.y,
           wk.ybar + coalesce(CASE WHEN slope.den <> 0 THEN slope.num / slope.den END, 0) * (tr.t - wk.tbar) AS yhat
    FROM tr JOIN wk USING (segment_id, w) JOIN slope USING (segment_id)
),
scored AS (
    SELECT segment_id,
           sum((yhat - y) * (yhat - y)) FILTER (WHERE y IS NOT NULL AND yhat IS NOT NULL) AS sse,
           count(*) FILTER (WHERE y IS NOT NULL AND yhat IS NOT NULL) AS n,
           count(*) FILTER (WHERE y IS NULL OR yhat IS NULL) AS gaps
    FROM forecast
    WHERE ds BETWEEN DATE '2020-01-01' AND DATE '2020-03-30'
    GROUP BY 1
),
scores AS (
    SELECT segment_id,
           CASE WHEN n > 0 THEN sqrt(sse) END AS root_sse,
           CASE WHEN n > 0 THEN sqrt(sse / n) END AS rmse,
           CAST(n AS BIGINT) AS n,
           gaps
    FROM scored
)"""

PARSED_SPEED_LINES_SQL = "WITH " + _LINES + r"""
SELECT period, segment_id, start_id, end_id, speeds,
       CAST(len(list_filter(speeds, lambda x: x IS NOT NULL)) AS INTEGER) AS n_present
FROM parsed
"""

SPEED_LINE_REJECTS_SQL = "WITH " + _LINES + r"""
SELECT period, reason, CAST(CASE WHEN reason = 'value_count' THEN n_values END AS INTEGER) AS n_values, line
FROM lines WHERE reason IS NOT NULL
"""

SPEED_EXPORT_QUALITY_SQL = "WITH " + _LINES + r"""
SELECT period, segment_id,
       count(*) AS n_lines,
       CAST(sum(len(list_filter(speeds, lambda x: x IS NOT NULL))) AS BIGINT) AS n_present,
       CAST(sum(len(list_filter(texts, lambda x: x = '' OR x = 'NaN'))) AS BIGINT) AS n_missing,
       CAST(sum(len(texts) - len(list_filter(speeds, lambda x: x IS NOT NULL))
                - len(list_filter(texts, lambda x: x = '' OR x = 'NaN'))) AS BIGINT) AS n_junk,
       CAST(sum(len(list_filter(speeds, lambda x: x = 0))) AS BIGINT) AS n_zero,
       min(list_min(speeds)) AS min_speed,
       max(list_max(speeds)) AS max_speed
FROM parsed GROUP BY 1, 2
"""

HOURLY_SPEEDS_LONG_SQL = "WITH " + _HOURS + r"""
SELECT segment_id, period, slot, ts_local, CAST(ts_local AS DATE) AS local_date, speed FROM hours
"""

HOURLY_SPEEDS_WALL_CLOCK_SQL = "WITH " + _LINES + r""",
slots AS (
    SELECT segment_id, period, unnest(speeds) AS speed, generate_subscripts(speeds, 1) - 1 AS slot
    FROM parsed
)
SELECT segment_id, period, CAST(slot AS INTEGER) AS slot,
       CASE period WHEN '2019' THEN TIMESTAMP '2019-01-01 00:00:00' ELSE TIMESTAMP '2020-01-01 00:00:00' END
           + slot * INTERVAL 1 HOUR AS ts_local,
       CAST(CASE period WHEN '2019' THEN TIMESTAMP '2019-01-01 00:00:00' ELSE TIMESTAMP '2020-01-01 00:00:00' END
           + slot * INTERVAL 1 HOUR AS DATE) AS local_date,
       speed
FROM slots
"""

DAILY_MEAN_SPEED_SQL = "WITH " + _HOURS + r"""
SELECT segment_id, CAST(ts_local AS DATE) AS ds, avg(speed) AS y, count(speed) AS n_hours
FROM hours GROUP BY 1, 2
"""

MATCHED_SEGMENTS_SQL = "WITH " + _LINES + r"""
SELECT segment_id, n_2019, n_2020, n_2019 * n_2020 AS n_pairs FROM (
    SELECT segment_id,
           count(*) FILTER (WHERE period = '2019') AS n_2019,
           count(*) FILTER (WHERE period = '2020Q1') AS n_2020
    FROM parsed GROUP BY 1
) WHERE n_2019 > 0 AND n_2020 > 0
"""

FIRST_N_SEGMENTS_SQL = "WITH " + _LINES + r"""
SELECT CAST(row_number() OVER (ORDER BY segment_id) AS INTEGER) AS rank, segment_id FROM (
    SELECT segment_id FROM parsed GROUP BY segment_id
    HAVING count(*) FILTER (WHERE period = '2019') > 0 AND count(*) FILTER (WHERE period = '2020Q1') > 0
    ORDER BY segment_id LIMIT 1000
)
"""

_ENTRIES = r"""
split_entries AS (
    SELECT list_name, ordinal,
           string_split(regexp_replace(entry, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS p
    FROM segment_lists
),
entries AS (
    SELECT list_name, ordinal, s AS start_id, e AS end_id, s || '-' || e AS segment_id FROM (
        SELECT list_name, ordinal, len(p) AS k,
               regexp_replace(p[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s,
               regexp_replace(p[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS e
        FROM split_entries
    ) WHERE k = 2 AND s <> '' AND e <> ''
)"""

SEGMENT_LIST_ENTRIES_SQL = "WITH " + _ENTRIES + r"""
SELECT list_name, ordinal, start_id, end_id, segment_id FROM entries
"""

LISTED_SEGMENT_COVERAGE_SQL = "WITH " + _LINES + "," + _ENTRIES + r""",
exported AS (
    SELECT segment_id, bool_or(period = '2019') AS in_2019, bool_or(period = '2020Q1') AS in_2020
    FROM parsed GROUP BY 1
)
SELECT l.list_name, l.segment_id, l.times_listed,
       coalesce(e.in_2019, false) AS in_2019, coalesce(e.in_2020, false) AS in_2020
FROM (SELECT list_name, segment_id, count(*) AS times_listed FROM entries GROUP BY 1, 2) l
LEFT JOIN exported e USING (segment_id)
"""

DAILY_SPEED_PANEL_SQL = "WITH " + _PANEL + r"""
SELECT segment_id, ds, split, y FROM panel
"""

SERIES_CV_SQL = "WITH " + _PANEL + r"""
SELECT segment_id, count(y) AS n_train, stddev_pop(y) / nullif(avg(y), 0) AS cv
FROM panel WHERE split = 'train' GROUP BY 1
"""

FLAT_SERIES_SCREEN_SQL = "WITH " + _PANEL + r"""
SELECT segment_id, cv, NOT coalesce(cv < 0.01, false) AS kept FROM (
    SELECT segment_id, stddev_pop(y) / nullif(avg(y), 0) AS cv FROM panel WHERE split = 'train' GROUP BY 1
)
"""

FORECAST_FRAME_SQL = "WITH " + _PANEL + r""",
trained AS (SELECT DISTINCT segment_id FROM panel WHERE split = 'train' AND y IS NOT NULL)
SELECT segment_id, ds, 'train' AS split FROM panel WHERE split = 'train' AND y IS NOT NULL
UNION ALL
SELECT t.segment_id, CAST(d AS DATE) AS ds, 'test' AS split
FROM trained t CROSS JOIN generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-03-31', INTERVAL 1 DAY) g(d)
"""

WEEKDAY_TREND_FORECAST_SQL = "WITH " + _WEEKDAY_TREND + r"""
SELECT segment_id, ds, split, y, yhat FROM forecast
"""

WEEKDAY_TREND_SCORES_SQL = "WITH " + _WEEKDAY_TREND + r"""
SELECT segment_id, root_sse, rmse, n FROM scores
"""

WEEKDAY_TREND_SCORES_PROPAGATE_SQL = "WITH " + _WEEKDAY_TREND + r"""
SELECT segment_id,
       CASE WHEN gaps = 0 THEN root_sse END AS root_sse,
       CASE WHEN gaps = 0 THEN rmse END AS rmse,
       n
FROM scores
"""

WEEKDAY_TREND_ERROR_HISTOGRAM_SQL = "WITH " + _WEEKDAY_TREND + r""",
vals AS (SELECT root_sse AS v FROM scores WHERE root_sse IS NOT NULL),
rng AS (
    SELECT lo, (hi - lo) / 20 AS w FROM (
        SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM vals HAVING count(*) > 0
    )
),
binned AS (
    SELECT least(CAST(floor((v - lo) / w) AS BIGINT) + 1, 20) AS bin, count(*) AS n
    FROM vals CROSS JOIN rng GROUP BY 1
)
SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS bin_lo, lo + b * w AS bin_hi,
       CAST(coalesce(binned.n, 0) AS BIGINT) AS n
FROM rng CROSS JOIN range(1, 21) r(b) LEFT JOIN binned ON binned.bin = b
"""
