"""Reference SQL (DuckDB) for point-in-time membership, written the direct way.

Parameters: ``[[run_time]]`` for the log, and ``[[as_of]]``, ``[[first]]``,
``[[second]]``, ``[[start]]``, ``[[end]]`` dates where a query needs them.
"""

from thematic.operators.ingest_sql import TYPED_CTES

LOG_CTES = TYPED_CTES + """,
ev AS (SELECT * FROM status_log WHERE tradedate <= DATE '[[as_of]]')"""


def _members_at(events: str) -> str:
    """Set-difference members of ``events`` (a relation with concept, wind_code, status)."""
    return f"""(SELECT DISTINCT concept, wind_code FROM {events} WHERE status = '纳入' AND wind_code IS NOT NULL
     EXCEPT
     SELECT DISTINCT concept, wind_code FROM {events} WHERE status = '剔除' AND wind_code IS NOT NULL)"""


EVENTS_AS_OF = "WITH " + LOG_CTES + "\nSELECT * FROM ev"

DISTINCT_CONCEPTS = "WITH " + TYPED_CTES + "\nSELECT DISTINCT concept FROM status_log WHERE concept IS NOT NULL"

CONCEPT_STOCKS = "WITH " + LOG_CTES + f""",
mem AS {_members_at('ev')}
SELECT c.concept, coalesce(string_agg(m.wind_code, ',' ORDER BY m.wind_code), '') AS stocks,
       CAST(count(m.wind_code) AS INTEGER) AS count
FROM (SELECT DISTINCT concept FROM ev WHERE concept IS NOT NULL) c
LEFT JOIN mem m ON m.concept = c.concept
GROUP BY c.concept"""

MEMBERS_EXCEPT = "WITH " + LOG_CTES + f"\nSELECT concept, wind_code FROM {_members_at('ev')} m"

LATEST_CTES = LOG_CTES + """,
latest AS (
  SELECT concept, wind_code, tradedate, status, similarity, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY concept, wind_code ORDER BY tradedate DESC, seq DESC) AS rn
    FROM ev WHERE wind_code IS NOT NULL) WHERE rn = 1
)"""

LATEST_STATUS = "WITH " + LATEST_CTES + "\nSELECT * FROM latest"

STOCK_CONCEPTS = "WITH " + LATEST_CTES + """
SELECT wind_code, string_agg(concept, ',' ORDER BY concept) AS concepts, CAST(count(*) AS INTEGER) AS count
FROM latest WHERE status = '纳入' AND concept IS NOT NULL GROUP BY wind_code"""

RULE_DISAGREEMENT = "WITH " + LATEST_CTES + f""",
mem AS {_members_at('ev')},
net AS (
  SELECT concept, wind_code,
         sum(CASE status WHEN '纳入' THEN 1 WHEN '剔除' THEN -1 ELSE 0 END) AS net
  FROM ev WHERE wind_code IS NOT NULL GROUP BY concept, wind_code
),
flags AS (
  SELECT n.concept, n.wind_code, m.wind_code IS NOT NULL AS in_set,
         coalesce(l.status = '纳入', false) AS in_latest, n.net > 0 AS in_net
  FROM net n
  LEFT JOIN mem m ON m.concept = n.concept AND m.wind_code = n.wind_code
  LEFT JOIN latest l ON l.concept = n.concept AND l.wind_code = n.wind_code
)
SELECT * FROM flags WHERE NOT (in_set = in_latest AND in_latest = in_net)"""

MEMBERSHIP_CHANGES = "WITH " + TYPED_CTES + f""",
e1 AS (SELECT * FROM status_log WHERE tradedate <= DATE '[[first]]'),
e2 AS (SELECT * FROM status_log WHERE tradedate <= DATE '[[second]]'),
a AS {_members_at('e1')},
b AS {_members_at('e2')}
SELECT concept, wind_code, 'joined' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT concept, wind_code, 'left' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)"""

STATE_CTES = TYPED_CTES + """,
events AS (SELECT * FROM status_log WHERE wind_code IS NOT NULL AND tradedate IS NOT NULL),
changes AS (
  SELECT concept, wind_code, tradedate,
         CAST(sum(CASE status WHEN '纳入' THEN 1 WHEN '剔除' THEN -1 ELSE 0 END) AS INTEGER) AS net,
         avg(similarity) AS similarity
  FROM events GROUP BY concept, wind_code, tradedate
),
state AS (
  SELECT concept, wind_code, tradedate AS valid_from,
         lead(tradedate) OVER (PARTITION BY concept, wind_code ORDER BY tradedate) AS valid_to,
         CAST(sum(net) OVER (PARTITION BY concept, wind_code ORDER BY tradedate
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net,
         similarity
  FROM changes
),
intervals AS (
  SELECT concept, wind_code, valid_from, valid_to, running_net > 0 AS active,
         CASE WHEN running_net > 0 THEN similarity ELSE 0.0 END AS weight
  FROM state
)"""

DAILY_PAIR_CHANGES = "WITH " + STATE_CTES + "\nSELECT * FROM changes"

RUNNING_MEMBERSHIP = "WITH " + STATE_CTES + """
SELECT concept, wind_code, valid_from AS tradedate, running_net, running_net > 0 AS active FROM state"""

SIMILARITY_STATE = "WITH " + STATE_CTES + "\nSELECT * FROM intervals"


def _maps_at(events: str, date_expr: str) -> str:
    """Both maps of ``events`` (all dated on or before ``date_expr``) as kind/map_key/members/count rows."""
    return f"""SELECT 'concept' AS kind, c.concept AS map_key,
       coalesce(string_agg(m.wind_code, ',' ORDER BY m.wind_code), '') AS members,
       CAST(count(m.wind_code) AS INTEGER) AS count, {date_expr} AS record_date
FROM (SELECT DISTINCT concept FROM {events} WHERE concept IS NOT NULL) c
LEFT JOIN {_members_at(events)} m ON m.concept = c.concept
GROUP BY c.concept
UNION ALL
SELECT 'stock', wind_code, string_agg(concept, ',' ORDER BY concept), CAST(count(*) AS INTEGER), {date_expr}
FROM (SELECT *, row_number() OVER (PARTITION BY concept, wind_code ORDER BY tradedate DESC, seq DESC) AS rn
      FROM {events} WHERE wind_code IS NOT NULL AND concept IS NOT NULL)
WHERE rn = 1 AND status = '纳入' GROUP BY wind_code"""


BUILD_MAPS = "WITH " + LOG_CTES + "\nSELECT *, CAST('[[run_time]]' AS TIMESTAMP) AS updatetime FROM (" + \
    _maps_at("ev", "DATE '[[as_of]]'") + ")"

SNAPSHOT_SINK = "WITH " + TYPED_CTES + """,
e1 AS (SELECT * FROM status_log WHERE tradedate <= DATE '[[first]]'),
e2 AS (SELECT * FROM status_log WHERE tradedate <= DATE '[[second]]')
SELECT *, CAST('[[run_time]]' AS TIMESTAMP) AS updatetime FROM (""" + \
    _maps_at("e1", "DATE '[[first]]'") + "\nUNION ALL\n" + _maps_at("e2", "DATE '[[second]]'") + ")"

# Month ends by the cursor rule: keep month m after the first while (first day of m-1) + 32 days <= end.
_MONTH_ENDS = """SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', {s}), date_trunc('month', {e}) + INTERVAL 1 MONTH,
                                      INTERVAL 1 MONTH)) AS m)
  WHERE {s} <= {e} AND (m = date_trunc('month', {s}) OR CAST(m - INTERVAL 1 MONTH + INTERVAL 32 DAY AS DATE) <= {e})"""

MONTHLY_MAPS = "WITH " + TYPED_CTES + """,
months AS (""" + _MONTH_ENDS.format(s="DATE '[[start]]'", e="DATE '[[end]]'") + """),
em AS (SELECT l.*, mo.month_end FROM status_log l JOIN months mo ON l.tradedate <= mo.month_end),
mem AS (
  SELECT DISTINCT month_end, concept, wind_code FROM em WHERE status = '纳入' AND wind_code IS NOT NULL
  EXCEPT
  SELECT DISTINCT month_end, concept, wind_code FROM em WHERE status = '剔除' AND wind_code IS NOT NULL
),
themes AS (SELECT DISTINCT month_end, concept FROM em WHERE concept IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month_end, concept, wind_code
                                              ORDER BY tradedate DESC, seq DESC) AS rn
                 FROM em WHERE wind_code IS NOT NULL AND concept IS NOT NULL) WHERE rn = 1
)
SELECT 'concept' AS kind, t.concept AS map_key,
       coalesce(string_agg(m.wind_code, ',' ORDER BY m.wind_code), '') AS members,
       CAST(count(m.wind_code) AS INTEGER) AS count, t.month_end AS record_date
FROM themes t LEFT JOIN mem m ON m.concept = t.concept AND m.month_end = t.month_end
GROUP BY t.concept, t.month_end
UNION ALL
SELECT 'stock', wind_code, string_agg(concept, ',' ORDER BY concept), CAST(count(*) AS INTEGER), month_end
FROM latest WHERE status = '纳入' GROUP BY wind_code, month_end"""

MONTH_ENDS = "WITH " + TYPED_CTES + """,
spans AS (SELECT concept, min(tradedate) AS s, max(tradedate) AS e FROM status_log
          WHERE tradedate IS NOT NULL AND concept IS NOT NULL GROUP BY concept)
SELECT concept, month_end FROM spans, LATERAL (""" + _MONTH_ENDS.format(s="spans.s", e="spans.e") + ")"

THEME_TURNOVER = "WITH " + TYPED_CTES + """,
firsts AS (
  SELECT concept, wind_code,
         min(CASE WHEN status = '纳入' THEN tradedate END) AS first_add,
         min(CASE WHEN status = '剔除' THEN tradedate END) AS first_remove
  FROM status_log WHERE tradedate IS NOT NULL AND wind_code IS NOT NULL AND concept IS NOT NULL
  GROUP BY concept, wind_code
),
moves AS (
  SELECT concept, CAST(date_trunc('month', first_add) AS DATE) AS month, 1 AS joined, 0 AS "left" FROM firsts
  WHERE first_add IS NOT NULL
    AND (first_remove IS NULL OR date_trunc('month', first_remove) > date_trunc('month', first_add))
  UNION ALL
  SELECT concept, CAST(date_trunc('month', first_remove) AS DATE), 0, 1 FROM firsts
  WHERE first_add IS NOT NULL AND first_remove IS NOT NULL
    AND date_trunc('month', first_remove) > date_trunc('month', first_add)
)
SELECT concept, month, CAST(sum(joined) AS BIGINT) AS joined, CAST(sum("left") AS BIGINT) AS "left"
FROM moves GROUP BY concept, month"""
