"""Reference SQL (DuckDB dialect) for the result-row reports.

Each constant states, independently of the DataFrame code, what one report
returns over views named after the input tables.  The tests run both and
compare.  The shared prefix builds current rows, file labels and labelled
rows the same way every report does.
"""

from __future__ import annotations

from rigroll.functions.text import NA_TOKENS, UNICODE_WHITESPACE


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_sql_str(t) for t in NA_TOKENS)
_WS = _sql_str(UNICODE_WHITESPACE)

CURRENT_ROWS_CTE = f"""
latest AS (
  SELECT file_name, max(landed_at) AS landed_at FROM result_rows GROUP BY file_name
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.file_name, r.row_idx ORDER BY r.row_id) AS rn
    FROM result_rows r JOIN latest l
      ON r.file_name = l.file_name AND r.landed_at = l.landed_at
  ) WHERE rn = 1
),
first_row AS (
  SELECT file_name, host, test_type FROM (
    SELECT file_name, host, test_type,
           row_number() OVER (PARTITION BY file_name ORDER BY row_idx) AS rn
    FROM cur
  ) WHERE rn = 1
),
labels AS (
  SELECT file_name,
    CASE WHEN host IS NULL OR host IN ({_TOKENS}) OR trim(host, {_WS}) = '' THEN NULL
         ELSE trim(host, {_WS}) END AS system,
    coalesce(nullif(regexp_extract(file_name, 'erisc_v[0-9]+_[0-9]+_[0-9]+'), ''),
             nullif(regexp_extract(file_name, 'v[0-9]+_[0-9]+_[0-9]+'), '')) AS firmware,
    CASE WHEN test_type = 'TestType.SERDES_PRBS' THEN 'PRBS'
         WHEN test_type = 'TestType.SIMPLE_PACKET' THEN 'DATA'
         WHEN contains(lower(file_name), 'prbs_test') THEN 'PRBS'
         WHEN contains(lower(file_name), 'data_test') THEN 'DATA' END AS kind
  FROM first_row
),
admitted AS (
  SELECT * FROM labels WHERE system IS NOT NULL AND firmware IS NOT NULL AND kind IS NOT NULL
),
lab AS (
  SELECT c.*, a.system, a.firmware, a.kind FROM cur c JOIN admitted a USING (file_name)
)
"""


def _with(body: str) -> str:
    return "WITH " + CURRENT_ROWS_CTE + body


CURRENT_RESULT_ROWS_SQL = _with("SELECT * FROM cur")

EXTRACT_FIRMWARE_SQL = """
SELECT file_name,
  coalesce(nullif(regexp_extract(file_name, 'erisc_v[0-9]+_[0-9]+_[0-9]+'), ''),
           nullif(regexp_extract(file_name, 'v[0-9]+_[0-9]+_[0-9]+'), '')) AS firmware
FROM (SELECT DISTINCT file_name FROM result_rows)
"""

CLASSIFY_KIND_SQL = _with("SELECT file_name, kind FROM labels")

EXTRACT_SYSTEM_SQL = _with("SELECT file_name, system FROM labels")

LABEL_ROWS_SQL = _with("SELECT row_id, file_name, system, firmware, kind FROM lab")

_PAYLOAD = (
    "host test_type test_ts chip port lane pattern duration_s bits_tested bit_errors ber "
    "packets_sent packets_received crc_errors status retries notes"
).split()

SPLIT_BY_KIND_SQL = _with(
    "SELECT kind, column_name, rows_filled FROM ("
    + " UNION ALL ".join(
        f"SELECT kind, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS rows_filled "
        f"FROM lab GROUP BY kind"
        for c in _PAYLOAD
    )
    + ") WHERE rows_filled > 0"
)

_FILLED = " + ".join(f"CAST(count({c}) > 0 AS INTEGER)" for c in _PAYLOAD)

COMPILE_STATS_SQL = _with(
    f"""
SELECT system, firmware, kind, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST({_FILLED} AS INTEGER) AS columns,
       CAST(count(*) + 1 AS BIGINT) AS last_row,
       CAST({_FILLED} AS INTEGER) AS last_col
FROM lab GROUP BY system, firmware, kind
"""
)

FILTER_SYSTEMS_SQL = _with(
    """
SELECT system, firmware, CAST(count(*) AS BIGINT) AS files FROM admitted
WHERE system IN (SELECT system FROM wanted_systems)
   OR NOT EXISTS (SELECT 1 FROM wanted_systems)
GROUP BY system, firmware
"""
)

MISSING_SYSTEMS_SQL = _with(
    """
SELECT DISTINCT system FROM wanted_systems
WHERE system NOT IN (SELECT system FROM admitted)
"""
)

RUN_TOTALS_SQL = _with(
    """
, g AS (
  SELECT a.system, a.firmware, (SELECT count(*) FROM lab l
      WHERE l.system = a.system AND l.firmware = a.firmware AND l.kind IN ('PRBS', 'DATA')) AS n
  FROM (SELECT DISTINCT system, firmware FROM admitted) a
)
SELECT CAST((SELECT count(*) FROM g) AS BIGINT) AS groups_processed,
       CAST((SELECT count(*) FROM g WHERE n > 0) AS BIGINT) AS groups_generated,
       CAST((SELECT count(*) FROM g WHERE n = 0) AS BIGINT) AS groups_failed,
       CAST((SELECT count(*) FROM admitted) AS BIGINT) AS files_admitted,
       CAST((SELECT count(*) FROM labels) - (SELECT count(*) FROM admitted) AS BIGINT) AS files_rejected,
       CAST((SELECT count(*) FROM lab) AS BIGINT) AS rows_compiled
"""
)

PIVOT_SUMMARY_SQL = _with(
    """
SELECT system, firmware, kind, lane, status, false AS status_total, CAST(count(*) AS BIGINT) AS rows
FROM lab GROUP BY system, firmware, kind, lane, status
UNION ALL
SELECT system, firmware, kind, lane, NULL AS status, true AS status_total, CAST(count(*) AS BIGINT) AS rows
FROM lab GROUP BY system, firmware, kind, lane
"""
)

PRBS_BER_SUMMARY_SQL = _with(
    """
SELECT system, firmware, chip, port, lane,
  CAST(count(*) FILTER (WHERE bits_tested IS NOT NULL AND bit_errors IS NOT NULL) AS BIGINT) AS samples,
  CAST(sum(bits_tested) FILTER (WHERE bits_tested IS NOT NULL AND bit_errors IS NOT NULL) AS BIGINT) AS bits,
  CAST(sum(bit_errors) FILTER (WHERE bits_tested IS NOT NULL AND bit_errors IS NOT NULL) AS BIGINT) AS errors,
  CASE WHEN bits <> 0 THEN CAST(errors AS DOUBLE) / CAST(bits AS DOUBLE) END AS ber
FROM lab WHERE kind = 'PRBS' GROUP BY system, firmware, chip, port, lane
"""
)

PACKET_LOSS_SUMMARY_SQL = _with(
    """
SELECT system, firmware, lane, sent, received, sent - received AS lost, crc_errors,
  CASE WHEN sent <> 0 THEN CAST(sent - received AS DOUBLE) / sent END AS loss_rate
FROM (
  SELECT system, firmware, lane,
    CAST(sum(packets_sent) FILTER (WHERE packets_sent IS NOT NULL AND packets_received IS NOT NULL) AS BIGINT) AS sent,
    CAST(sum(packets_received) FILTER (WHERE packets_sent IS NOT NULL AND packets_received IS NOT NULL) AS BIGINT) AS received,
    CAST(coalesce(sum(crc_errors), 0) AS BIGINT) AS crc_errors
  FROM lab WHERE kind = 'DATA' GROUP BY system, firmware, lane
)
"""
)

FIRMWARE_BER_COMPARISON_SQL = _with(
    f"""
SELECT firmware, systems, bits, errors,
  CASE WHEN bits <> 0 THEN CAST(errors AS DOUBLE) / bits END AS ber,
  CASE WHEN n_status > 0 THEN CAST(fails AS DOUBLE) / n_status END AS fail_share
FROM (
  SELECT firmware, CAST(count(DISTINCT system) AS BIGINT) AS systems,
    CAST(sum(bits_tested) FILTER (WHERE bits_tested IS NOT NULL AND bit_errors IS NOT NULL) AS BIGINT) AS bits,
    CAST(sum(bit_errors) FILTER (WHERE bits_tested IS NOT NULL AND bit_errors IS NOT NULL) AS BIGINT) AS errors,
    count(*) FILTER (WHERE upper(trim(status, {_WS})) = 'FAIL') AS fails,
    count(status) AS n_status
  FROM lab WHERE kind = 'PRBS' GROUP BY firmware
)
"""
)

FIRMWARE_REGRESSIONS_SQL = _with(
    """
, per AS (
  SELECT system, firmware, CAST(sum(bit_errors) AS DOUBLE) / sum(bits_tested) AS ber
  FROM lab WHERE kind = 'PRBS' AND bits_tested IS NOT NULL AND bit_errors IS NOT NULL
  GROUP BY system, firmware HAVING sum(bits_tested) <> 0
),
ordered AS (
  SELECT system, firmware, ber,
    lag(firmware) OVER w AS from_firmware, lag(ber) OVER w AS from_ber
  FROM per
  WINDOW w AS (PARTITION BY system ORDER BY
    CAST(regexp_extract(firmware, '([0-9]+)_([0-9]+)_([0-9]+)', 1) AS DECIMAL(38,0)),
    CAST(regexp_extract(firmware, '([0-9]+)_([0-9]+)_([0-9]+)', 2) AS DECIMAL(38,0)),
    CAST(regexp_extract(firmware, '([0-9]+)_([0-9]+)_([0-9]+)', 3) AS DECIMAL(38,0)),
    starts_with(firmware, 'erisc_'), firmware)
)
SELECT system, from_firmware, firmware AS to_firmware, from_ber, ber AS to_ber,
  CASE WHEN from_ber <> 0 THEN ber / from_ber END AS ratio
FROM ordered WHERE from_firmware IS NOT NULL AND ber > from_ber
"""
)

WORST_LANES_TOPK_SQL = _with(
    """
, links AS (
  SELECT system, firmware, chip, port, lane, CAST(sum(bit_errors) AS DOUBLE) / sum(bits_tested) AS ber
  FROM lab WHERE kind = 'PRBS' AND chip IS NOT NULL AND port IS NOT NULL AND lane IS NOT NULL
    AND bits_tested IS NOT NULL AND bit_errors IS NOT NULL
  GROUP BY system, firmware, chip, port, lane HAVING sum(bits_tested) <> 0
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY system ORDER BY ber DESC) AS INTEGER) AS rank FROM links
) WHERE rank <= 10
"""
)

DAILY_PASS_RATE_SQL = _with(
    f"""
SELECT system, kind, day, passed, failed, other,
  CASE WHEN passed + failed > 0 THEN CAST(passed AS DOUBLE) / (passed + failed) END AS pass_rate
FROM (
  SELECT system, kind, CAST(timezone('UTC', test_ts) AS DATE) AS day,
    CAST(count(*) FILTER (WHERE upper(trim(status, {_WS})) = 'PASS') AS BIGINT) AS passed,
    CAST(count(*) FILTER (WHERE upper(trim(status, {_WS})) = 'FAIL') AS BIGINT) AS failed,
    CAST(count(*) FILTER (WHERE status IS NULL OR upper(trim(status, {_WS})) NOT IN ('PASS', 'FAIL')) AS BIGINT) AS other
  FROM lab WHERE test_ts IS NOT NULL GROUP BY ALL
)
"""
)

LANE_FAILURE_STREAKS_SQL = _with(
    f"""
, r AS (
  SELECT system, chip, port, lane, test_ts, row_id,
         coalesce(upper(trim(status, {_WS})) = 'FAIL', false) AS fail
  FROM lab WHERE system IS NOT NULL AND chip IS NOT NULL AND port IS NOT NULL
    AND lane IS NOT NULL AND test_ts IS NOT NULL
),
g AS (
  SELECT *, row_number() OVER (PARTITION BY system, chip, port, lane ORDER BY test_ts, row_id)
          - row_number() OVER (PARTITION BY system, chip, port, lane, fail ORDER BY test_ts, row_id) AS grp
  FROM r
),
runs AS (
  SELECT system, chip, port, lane, CAST(count(*) AS BIGINT) AS longest,
         min(test_ts) AS started_at, max(test_ts) AS ended_at, min(row_id) AS first_id
  FROM g WHERE fail GROUP BY system, chip, port, lane, grp
)
SELECT system, chip, port, lane, longest, started_at, ended_at FROM (
  SELECT *, row_number() OVER (PARTITION BY system, chip, port, lane
                               ORDER BY longest DESC, started_at, first_id) AS rn FROM runs
) WHERE rn = 1
"""
)

STRAY_HOST_ROWS_SQL = _with(
    f"""
SELECT row_id, file_name, row_idx, system, host AS row_host FROM lab
WHERE host IS NULL OR trim(host, {_WS}) <> system
"""
)

RELOADED_FILES_SQL = """
WITH land AS (
  SELECT file_name, CAST(count(DISTINCT landed_at) AS BIGINT) AS landings,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM result_rows GROUP BY file_name HAVING count(DISTINCT landed_at) >= 2
),
a AS (
  SELECT r.* EXCLUDE (row_id, landed_at) FROM result_rows r JOIN land USING (file_name)
  WHERE r.landed_at = land.first_landed
),
b AS (
  SELECT r.* EXCLUDE (row_id, landed_at) FROM result_rows r JOIN land USING (file_name)
  WHERE r.landed_at = land.last_landed
),
d AS (
  SELECT DISTINCT file_name FROM ((SELECT * FROM a EXCEPT ALL SELECT * FROM b)
                                  UNION ALL (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
)
SELECT land.*, d.file_name IS NOT NULL AS changed FROM land LEFT JOIN d USING (file_name)
"""

LATE_LANDINGS_SQL = _with(
    """
SELECT file_name, max(test_ts) AS last_test, max(landed_at) AS landed_at,
  (epoch_us(max(landed_at)) - epoch_us(max(test_ts))) / 3600000000.0 AS lag_hours
FROM cur WHERE test_ts IS NOT NULL GROUP BY file_name
HAVING (epoch_us(max(landed_at)) - epoch_us(max(test_ts))) / 3600000000.0 > 24
"""
)

# Oracles for the approximate reports give the exact counts; the quantile
# and distinct-count values themselves are checked against exact values
# with the stated tolerance in the tests.
APPROX_BER_SAMPLES_SQL = _with(
    """
SELECT system, firmware, CAST(count(ber) AS BIGINT) AS samples
FROM lab WHERE kind = 'PRBS' AND ber IS NOT NULL GROUP BY system, firmware
"""
)

EXACT_DISTINCT_LINKS_SQL = _with(
    """
SELECT firmware,
  CAST(count(DISTINCT CASE WHEN system IS NOT NULL AND chip IS NOT NULL AND port IS NOT NULL
                            AND lane IS NOT NULL THEN (system, chip, port, lane) END) AS BIGINT) AS links,
  CAST(count(*) AS BIGINT) AS rows
FROM lab GROUP BY firmware
"""
)

GROUP_REPORT_SQL = _with(
    """
SELECT g.system, g.firmware, g.system || '_' || g.firmware AS report_name,
  CAST(count(l.row_id) FILTER (WHERE l.kind = 'PRBS') AS BIGINT) AS prbs_rows,
  CAST(count(l.row_id) FILTER (WHERE l.kind = 'DATA') AS BIGINT) AS data_rows,
  CAST(count(DISTINCT l.file_name) FILTER (WHERE l.kind = 'PRBS') AS BIGINT) AS prbs_files,
  CAST(count(DISTINCT l.file_name) FILTER (WHERE l.kind = 'DATA') AS BIGINT) AS data_files,
  count(l.row_id) > 0 AS generated
FROM (SELECT DISTINCT system, firmware FROM admitted) g
LEFT JOIN lab l ON l.system = g.system AND l.firmware = g.firmware
GROUP BY g.system, g.firmware
"""
)

SELECTED_GROUP_REPORT_SQL = _with(
    """
SELECT g.system, g.firmware, g.system || '_' || g.firmware AS report_name,
  CAST(count(l.row_id) FILTER (WHERE l.kind = 'PRBS') AS BIGINT) AS prbs_rows,
  CAST(count(l.row_id) FILTER (WHERE l.kind = 'DATA') AS BIGINT) AS data_rows,
  CAST(count(DISTINCT l.file_name) FILTER (WHERE l.kind = 'PRBS') AS BIGINT) AS prbs_files,
  CAST(count(DISTINCT l.file_name) FILTER (WHERE l.kind = 'DATA') AS BIGINT) AS data_files,
  count(l.row_id) > 0 AS generated
FROM (SELECT DISTINCT system, firmware FROM admitted
      WHERE system IN (SELECT system FROM wanted_systems)
         OR NOT EXISTS (SELECT 1 FROM wanted_systems)) g
LEFT JOIN lab l ON l.system = g.system AND l.firmware = g.firmware
GROUP BY g.system, g.firmware
"""
)

EXPORT_MANIFEST_SQL = _with(
    """
SELECT system, firmware, kind, system || '_' || firmware AS report_name, CAST(count(*) AS BIGINT) AS rows
FROM lab GROUP BY system, firmware, kind
"""
)

SYSTEM_FIRMWARE_MATRIX_SQL = _with(
    """
SELECT s.system, f.firmware,
  CAST(count(*) FILTER (l.kind = 'PRBS') AS BIGINT) AS prbs_rows,
  CAST(count(*) FILTER (l.kind = 'DATA') AS BIGINT) AS data_rows
FROM (SELECT DISTINCT system FROM lab) s CROSS JOIN (SELECT DISTINCT firmware FROM lab) f
LEFT JOIN lab l ON l.system = s.system AND l.firmware = f.firmware
GROUP BY s.system, f.firmware
"""
)

WEEKLY_LINK_BER_SQL = _with(
    """
SELECT system, chip, port, lane, week, samples, bits, errors,
  CASE WHEN bits <> 0 THEN CAST(errors AS DOUBLE) / bits END AS ber
FROM (
  SELECT system, chip, port, lane,
    CAST(date_trunc('week', CAST(timezone('UTC', test_ts) AS DATE)) AS DATE) AS week,
    CAST(count(*) AS BIGINT) AS samples, CAST(sum(bits_tested) AS BIGINT) AS bits,
    CAST(sum(bit_errors) AS BIGINT) AS errors
  FROM lab WHERE kind = 'PRBS' AND test_ts IS NOT NULL AND bits_tested IS NOT NULL
    AND bit_errors IS NOT NULL AND system IS NOT NULL AND chip IS NOT NULL
    AND port IS NOT NULL AND lane IS NOT NULL
  GROUP BY ALL
)
"""
)

REFRESHED_SUMMARIES_SQL = _with(
    """
, changed AS (
  SELECT DISTINCT system, firmware FROM lab
  WHERE landed_at >= (SELECT max(landed_at) FROM result_rows) - INTERVAL 7 DAY
),
lane_status AS (
  SELECT system, firmware, kind, lane, status, false AS status_total, CAST(count(*) AS BIGINT) AS rows
  FROM lab GROUP BY system, firmware, kind, lane, status
  UNION ALL
  SELECT system, firmware, kind, lane, NULL AS status, true AS status_total, CAST(count(*) AS BIGINT) AS rows
  FROM lab GROUP BY system, firmware, kind, lane
)
SELECT p.* FROM lane_status p SEMI JOIN changed c ON p.system = c.system AND p.firmware = c.firmware
"""
)

_MEASURE_ROWS = " UNION ALL ".join(
    f"SELECT system, firmware, kind, lane, '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM lab"
    for m in (
        "duration_s", "bits_tested", "bit_errors", "ber", "packets_sent", "packets_received", "crc_errors", "retries"
    )
)

PIVOT_MEASURES_SQL = _with(
    f"""
, vals AS (SELECT * FROM ({_MEASURE_ROWS}) WHERE v IS NOT NULL AND NOT isnan(v))
SELECT system, firmware, kind, lane, grouping(lane) = 1 AS lane_total, measure,
  count(*) AS samples, sum(v) AS total, avg(v) AS mean, min(v) AS least, max(v) AS greatest
FROM vals
GROUP BY GROUPING SETS ((system, firmware, kind, measure, lane), (system, firmware, kind, measure))
"""
)

_VERDICTS = f"""
, verdicts AS (
  SELECT *, upper(trim(status, {_WS})) = 'FAIL' AS failed FROM lab
  WHERE upper(trim(status, {_WS})) IN ('PASS', 'FAIL')
)
"""

DEBUG_REPORT_SQL = _with(
    _VERDICTS
    + """
, placed AS (
  SELECT *,
    sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (
      PARTITION BY system, kind, chip, port, lane ORDER BY test_ts DESC, row_id DESC) AS passes_after,
    max(CASE WHEN NOT failed THEN test_ts END) OVER (PARTITION BY system, kind, chip, port, lane) AS last_pass_at,
    row_number() OVER (PARTITION BY system, kind, chip, port, lane ORDER BY test_ts DESC, row_id DESC) AS back
  FROM verdicts WHERE chip IS NOT NULL AND port IS NOT NULL AND lane IS NOT NULL AND test_ts IS NOT NULL
),
run AS (
  SELECT system, kind, chip, port, lane, min(test_ts) AS failing_since, count(*) AS failures
  FROM placed WHERE passes_after = 0 GROUP BY ALL
)
SELECT system, kind, chip, port, lane, failing_since, failures, last_pass_at, firmware, file_name, row_idx, notes
FROM run JOIN placed USING (system, kind, chip, port, lane) WHERE back = 1
"""
)

FAILURE_PATTERNS_SQL = _with(
    _VERDICTS
    + """
, cells AS (
  SELECT row_id, kind, failed, place, factor, value FROM (
    SELECT row_id, kind, failed,
      unnest([1, 2, 3, 4, 5, 6]) AS place,
      unnest(['system', 'firmware', 'chip', 'port', 'lane', 'pattern']) AS factor,
      unnest([system, firmware, CAST(chip AS VARCHAR), CAST(port AS VARCHAR), CAST(lane AS VARCHAR), pattern]) AS value
    FROM verdicts
  ) WHERE value IS NOT NULL
),
sets AS (
  SELECT kind, failed, factor AS factor_a, value AS value_a, NULL AS factor_b, NULL AS value_b FROM cells
  UNION ALL
  SELECT a.kind, a.failed, a.factor, a.value, b.factor, b.value
  FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place
),
usual AS (SELECT kind, avg(CAST(failed AS INT)) AS share FROM verdicts GROUP BY kind)
SELECT s.kind, factor_a, value_a, factor_b, value_b, count(*) AS rows, count(*) FILTER (failed) AS failed,
  avg(CAST(failed AS INT)) AS fail_share, avg(CAST(failed AS INT)) / any_value(u.share) AS lift
FROM sets s JOIN usual u ON s.kind = u.kind
GROUP BY s.kind, factor_a, value_a, factor_b, value_b
HAVING count(*) FILTER (failed) > 0
"""
)

FIRST_FAIL_AFTER_UPGRADE_SQL = _with(
    _VERDICTS
    + """
, first_run AS (
  SELECT system, firmware, min(test_ts) AS upgraded_at,
    [CAST(x AS DECIMAL(38,0)) for x in regexp_extract_all(firmware, '[0-9]+')]
      || [CAST(starts_with(firmware, 'erisc_') AS DECIMAL(38,0))] AS version
  FROM lab WHERE test_ts IS NOT NULL GROUP BY system, firmware
),
upgraded AS (
  SELECT n.system, n.firmware, n.upgraded_at FROM first_run n JOIN first_run o
    ON n.system = o.system AND n.firmware <> o.firmware AND o.upgraded_at <= n.upgraded_at
  GROUP BY ALL HAVING bool_and(n.version > o.version)
)
SELECT system, firmware, chip, port, lane, upgraded_at, test_ts AS failed_at, row_id,
  (epoch_us(test_ts) - epoch_us(upgraded_at)) / 3.6e9 AS hours_since
FROM (
  SELECT v.*, u.upgraded_at,
    row_number() OVER (PARTITION BY system, firmware, chip, port, lane ORDER BY test_ts, row_id) AS rn
  FROM verdicts v JOIN upgraded u USING (system, firmware)
  WHERE failed AND chip IS NOT NULL AND port IS NOT NULL AND lane IS NOT NULL AND test_ts IS NOT NULL
) WHERE rn = 1
"""
)

LINK_ALERTS_SQL = _with(
    _VERDICTS
    + """
, on_link AS (
  SELECT * FROM verdicts WHERE chip IS NOT NULL AND port IS NOT NULL AND lane IS NOT NULL AND test_ts IS NOT NULL
),
told AS (
  SELECT *, lag(failed) OVER link AS failed_before, lead(test_ts) OVER link AS next_at,
    min(test_ts) FILTER (NOT failed) OVER (
      PARTITION BY system, kind, chip, port, lane ORDER BY test_ts, row_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_pass
  FROM on_link
  WINDOW link AS (PARTITION BY system, kind, chip, port, lane ORDER BY test_ts, row_id)
)
SELECT 'failing' AS alert, row_id, system, kind, chip, port, lane, test_ts AS started_at, next_pass AS ended_at
FROM told WHERE failed AND NOT coalesce(failed_before, false)
UNION ALL
SELECT 'silent', row_id, system, kind, chip, port, lane, test_ts, next_at
FROM told WHERE coalesce(next_at, (SELECT max(test_ts) FROM on_link)) - test_ts > INTERVAL 30 DAY
"""
)

CO_FAILING_LINKS_SQL = _with(
    _VERDICTS
    + """
, f AS (
  SELECT system, chip, port, lane, epoch_us(test_ts) AS s, epoch_us(test_ts) + CAST(round(duration_s * 1000000) AS BIGINT) AS e
  FROM verdicts
  WHERE failed AND duration_s > 0 AND NOT isnan(duration_s) AND test_ts IS NOT NULL
    AND chip IS NOT NULL AND port IS NOT NULL AND lane IS NOT NULL
),
n AS (SELECT system, chip, port, lane, count(*) AS failures FROM f GROUP BY ALL)
SELECT a.system, a.chip AS chip_a, a.port AS port_a, a.lane AS lane_a, b.chip AS chip_b, b.port AS port_b, b.lane AS lane_b,
  count(*) AS overlaps, any_value(x.failures) AS failures_a, any_value(y.failures) AS failures_b
FROM f a JOIN f b ON a.system = b.system AND a.s < b.e AND b.s < a.e
  AND (a.chip < b.chip OR a.chip = b.chip AND (a.port < b.port OR a.port = b.port AND a.lane < b.lane))
JOIN n x ON x.system = a.system AND x.chip = a.chip AND x.port = a.port AND x.lane = a.lane
JOIN n y ON y.system = b.system AND y.chip = b.chip AND y.port = b.port AND y.lane = b.lane
GROUP BY a.system, a.chip, a.port, a.lane, b.chip, b.port, b.lane
"""
)
