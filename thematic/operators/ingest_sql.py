"""Reference SQL (DuckDB) for typing symbol records and building the event log."""

from thematic.sources.vendor_sql import SYMBOLS_CTES

# A strict vendor date: four-digit year, one- or two-digit month and day, a real day.
_DATE = ("CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
         "THEN TRY_CAST(split_part({x}, '-', 1) || '-' || lpad(split_part({x}, '-', 2), 2, '0') "
         "|| '-' || lpad(split_part({x}, '-', 3), 2, '0') AS DATE) END")


def strict_date(x: str) -> str:
    """DuckDB expression reading text ``x`` as a strict vendor date."""
    return _DATE.format(x=x)


TYPED_CTES = SYMBOLS_CTES + f""",
typed AS (
  SELECT response_id, concept_id, pos,
    code AS wind_code, name AS sec_name,
    {strict_date('CASE WHEN "addDate" IS NOT NULL THEN "addDate" ELSE "delDate" END')} AS tradedate,
    CASE WHEN isfinite(TRY_CAST("conceptSimilarity" AS DOUBLE)) THEN TRY_CAST("conceptSimilarity" AS DOUBLE)
         ELSE 0.0 END AS similarity,
    CASE isvalid WHEN '1' THEN '纳入' WHEN '0' THEN '剔除' ELSE isvalid END AS status,
    ("addDate" IS NOT NULL AND "addDate" <> '' AND {strict_date('"addDate"')} IS NULL)
      OR ("delDate" IS NOT NULL AND "delDate" <> '' AND {strict_date('"delDate"')} IS NULL) AS bad_date
  FROM rec
),
quarantine AS (
  SELECT s.concept_id,
    CASE
      WHEN bool_or(s.outcome = 'malformed') THEN 'malformed'
      WHEN bool_or(s.outcome = 'auth_error') THEN 'auth_error'
      WHEN bool_or(s.outcome = 'status_error') THEN 'status_error'
      WHEN bool_or(s.outcome = 'ok' AND (s.s IS NULL OR json_array_length(s.s) = 0)) THEN 'no_symbols'
      WHEN bool_or(coalesce(b.bad, false)) THEN 'bad_date'
    END AS reason,
    CAST(coalesce(sum(CASE WHEN s.outcome = 'ok' THEN json_array_length(s.s) END), 0) AS BIGINT) AS records
  FROM sym s
  LEFT JOIN (SELECT response_id, bool_or(bad_date) AS bad FROM typed GROUP BY response_id) b
    ON b.response_id = s.response_id
  GROUP BY s.concept_id
),
entries AS (SELECT DISTINCT id, name FROM catalog WHERE id IS NOT NULL),
status_log AS (
  SELECT t.wind_code, t.sec_name, t.tradedate, t.similarity, e.name AS concept, t.status,
    CAST('[[run_time]]' AS TIMESTAMP) AS updatetime,
    row_number() OVER (PARTITION BY e.name ORDER BY t.response_id, t.pos) AS seq
  FROM typed t
  JOIN entries e ON e.id = t.concept_id
  JOIN quarantine q ON q.concept_id = t.concept_id AND q.reason IS NULL
)"""

NORMALIZE_STATUS = "WITH " + TYPED_CTES + """
SELECT t.response_id, t.pos, t.wind_code, t.sec_name, t.tradedate, t.similarity, n.concept, t.status
FROM typed t LEFT JOIN theme_name n ON n.concept_id = t.concept_id"""

CONCEPT_QUARANTINE = "WITH " + TYPED_CTES + """
SELECT concept_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, records
FROM quarantine"""

STATUS_LOG = "WITH " + TYPED_CTES + "\nSELECT * FROM status_log"

_LOG_COLUMNS = "wind_code, sec_name, tradedate, similarity, concept, status"

STATUS_SINK = "WITH " + TYPED_CTES + f"""
SELECT {_LOG_COLUMNS}, CAST('[[first_run]]' AS TIMESTAMP) AS updatetime, seq FROM status_log
UNION ALL
SELECT {_LOG_COLUMNS}, CAST('[[second_run]]' AS TIMESTAMP) AS updatetime, seq FROM status_log"""
