"""Reference SQL (DuckDB dialect) for the collection reports.

Independent statements of what the collection reports return, over views
named after the input tables; the tests run both and compare.
"""

from __future__ import annotations

from rigroll.functions.text import UNICODE_WHITESPACE


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = _sql_str(UNICODE_WHITESPACE)

COLLECTION_CTE = f"""
req AS (
  SELECT req_pos, trim(ticket_key, {_WS}) AS ticket_key FROM ticket_requests
  WHERE ticket_key IS NOT NULL AND ticket_key <> ''
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key
      ORDER BY updated_at DESC, coalesce(len(attachments), -1) DESC) AS rn
    FROM issues
  ) WHERE rn = 1
),
att_all AS (
  SELECT issue_key, UNNEST(attachments) AS a, UNNEST(range(len(attachments))) AS pos
  FROM cur WHERE attachments IS NOT NULL
),
att AS (
  SELECT issue_key, CAST(pos AS INTEGER) AS att_pos, a.att_id AS att_id, a.filename AS filename, a.uri AS uri
  FROM att_all WHERE ends_with(lower(a.filename), '.csv')
),
body AS (
  SELECT uri, http_status, http_status = 200 AND content IS NOT NULL AS ok,
         CAST(octet_length(content) AS BIGINT) AS n, sha256(content) AS digest
  FROM attachment_bodies
),
outcome AS (
  SELECT att.*, coalesce(body.ok, false) AS fetch_ok,
         CASE WHEN body.ok THEN body.n END AS content_bytes,
         CASE WHEN body.ok THEN body.digest END AS digest,
         body.uri IS NULL AS missing, body.http_status
  FROM att LEFT JOIN body USING (uri)
),
per_issue AS (
  SELECT c.issue_key,
         CAST(count(o.att_pos) AS BIGINT) AS csv_count,
         CAST(count(o.att_pos) FILTER (WHERE o.fetch_ok) AS BIGINT) AS downloaded,
         coalesce(list('Failed to download ' || o.filename ORDER BY o.att_pos)
                  FILTER (WHERE NOT o.fetch_ok), []) AS failed
  FROM cur c LEFT JOIN outcome o USING (issue_key)
  GROUP BY c.issue_key
),
results AS (
  SELECT r.req_pos, r.ticket_key, p.issue_key IS NOT NULL AS found,
         coalesce(p.csv_count, 0) AS csv_count, coalesce(p.downloaded, 0) AS downloaded,
         CASE WHEN p.issue_key IS NULL THEN ['Ticket ' || r.ticket_key || ' not found or could not be retrieved']
              WHEN p.csv_count = 0 THEN ['No CSV attachments found on ticket ' || r.ticket_key]
              ELSE p.failed END AS errors
  FROM req r LEFT JOIN per_issue p ON p.issue_key = r.ticket_key
),
writes AS (
  SELECT o.issue_key, o.att_pos, o.uri, o.content_bytes, o.digest,
         o.issue_key || '_' || replace(replace(replace(o.filename, ' ', '_'), '/', '_'), '\\', '_') AS landed_name,
         k.last_req_pos, k.n_req
  FROM outcome o JOIN (SELECT ticket_key, max(req_pos) AS last_req_pos, count(*) AS n_req
                       FROM req GROUP BY ticket_key) k ON k.ticket_key = o.issue_key
  WHERE o.fetch_ok
)
"""


def _with(body: str) -> str:
    return "WITH " + COLLECTION_CTE + body


NORMALIZE_KEYS_SQL = _with("SELECT req_pos, ticket_key FROM req")

CURRENT_ISSUE_VERSIONS_SQL = _with(
    "SELECT issue_key, issue_id, status, updated_at, CAST(len(attachments) AS BIGINT) AS attachment_count FROM cur"
)

LOOKUP_TICKETS_SQL = _with(
    """
SELECT r.req_pos, r.ticket_key, c.issue_key IS NOT NULL AS found, c.issue_id
FROM req r LEFT JOIN cur c ON c.issue_key = r.ticket_key
"""
)

CSV_ATTACHMENTS_SQL = _with("SELECT issue_key, att_pos, att_id, filename, uri FROM att")

LANDED_NAMES_SQL = _with(
    """
SELECT issue_key, att_pos,
  issue_key || '_' || replace(replace(replace(filename, ' ', '_'), '/', '_'), '\\', '_') AS landed_name
FROM att
"""
)

FETCH_ATTACHMENTS_SQL = _with("SELECT issue_key, att_pos, uri, fetch_ok, content_bytes FROM outcome")

TICKET_RESULTS_SQL = _with("SELECT * FROM results")

COLLECTION_TOTALS_SQL = _with(
    """
SELECT CAST(count(*) AS BIGINT) AS tickets_processed,
       CAST(count(*) FILTER (WHERE found) AS BIGINT) AS tickets_found,
       CAST(coalesce(sum(csv_count), 0) AS BIGINT) AS csv_found,
       CAST(coalesce(sum(downloaded), 0) AS BIGINT) AS csv_downloaded,
       CAST(coalesce(sum(len(errors)), 0) AS BIGINT) AS errors
FROM results
"""
)

ERROR_REPORT_SQL = _with(
    """
SELECT req_pos, ticket_key, CAST(pos AS INTEGER) AS error_pos, err AS error FROM (
  SELECT req_pos, ticket_key, UNNEST(errors) AS err, UNNEST(range(len(errors))) AS pos FROM results
)
"""
)

LAND_ATTACHMENTS_SQL = _with(
    """
SELECT landed_name, issue_key, att_pos, uri, content_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY landed_name ORDER BY last_req_pos DESC, att_pos DESC) AS rn
  FROM writes
) WHERE rn = 1
"""
)

LANDED_NAME_COLLISIONS_SQL = _with(
    """
SELECT landed_name, CAST(count(*) AS BIGINT) AS writers, CAST(sum(n_req) AS BIGINT) AS writes,
       CAST(count(DISTINCT digest) AS BIGINT) AS distinct_contents
FROM writes GROUP BY landed_name HAVING count(*) >= 2
"""
)

FETCH_FAILURES_BY_STATUS_SQL = _with(
    """
SELECT CASE WHEN missing THEN 'missing' WHEN http_status = 200 THEN 'empty'
            ELSE CAST(http_status AS VARCHAR) END AS outcome,
       CAST(count(*) AS BIGINT) AS attachments, CAST(count(DISTINCT issue_key) AS BIGINT) AS issues
FROM outcome WHERE NOT fetch_ok GROUP BY 1
"""
)

DUPLICATE_ATTACHMENT_CONTENT_SQL = _with(
    """
SELECT digest AS content_sha256, CAST(count(DISTINCT uri) AS BIGINT) AS uris,
       CAST(count(DISTINCT issue_key) AS BIGINT) AS issues, max(content_bytes) AS bytes
FROM outcome WHERE fetch_ok GROUP BY digest HAVING count(DISTINCT uri) >= 2
"""
)

SCAN_FILES_SQL = _with(
    """
SELECT landed_name AS file_name, content_bytes AS bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY landed_name ORDER BY last_req_pos DESC, att_pos DESC) AS rn
  FROM writes
) WHERE rn = 1 AND ends_with(landed_name, '.csv') AND NOT starts_with(landed_name, '_')
  AND NOT starts_with(landed_name, '.') AND content_bytes > 0
"""
)

CASE_SKIPPED_LANDINGS_SQL = _with(
    """
SELECT landed_name,
  CASE WHEN NOT ends_with(landed_name, '.csv') THEN 'extension_case'
       WHEN starts_with(landed_name, '_') OR starts_with(landed_name, '.') THEN 'hidden_name'
       ELSE 'zero_bytes' END AS reason
FROM (
  SELECT *, row_number() OVER (PARTITION BY landed_name ORDER BY last_req_pos DESC, att_pos DESC) AS rn
  FROM writes
) WHERE rn = 1 AND NOT (ends_with(landed_name, '.csv') AND NOT starts_with(landed_name, '_')
  AND NOT starts_with(landed_name, '.') AND content_bytes > 0)
"""
)

RETRIABLE_FETCHES_SQL = _with(
    """
SELECT issue_key, att_pos, filename, uri, http_status FROM outcome
WHERE NOT fetch_ok AND http_status BETWEEN 500 AND 599
  AND issue_key IN (SELECT ticket_key FROM req)
"""
)
