"""Reference SQL (DuckDB) for the theme return index over the whole calendar.

The direct formulation: every active pair is expanded to every trading day by
a range join on the aligned day x(d), then summed per theme and day.
"""

from thematic.operators.membership_sql import STATE_CTES

INDEX_CTES = STATE_CTES + """,
daily AS (
  SELECT "DATETIME" AS tradedate, wind_code, avg("PCT_CHG") AS pct_chg
  FROM stock_returns WHERE "PCT_CHG" IS NOT NULL AND NOT isnan("PCT_CHG")
  GROUP BY "DATETIME", wind_code
),
cal AS (SELECT DISTINCT tradedate FROM daily),
event_days AS (SELECT DISTINCT tradedate FROM events),
eff_event AS (
  SELECT c.tradedate, max(CASE WHEN e.tradedate IS NOT NULL THEN c.tradedate END)
         OVER (ORDER BY c.tradedate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
  FROM cal c LEFT JOIN event_days e ON e.tradedate = c.tradedate
),
eff_asof AS (SELECT tradedate, tradedate AS x FROM cal),
themes AS (SELECT DISTINCT concept FROM status_log WHERE concept IS NOT NULL)"""


def _aligned(eff: str) -> str:
    return f"""SELECT i.concept, i.wind_code, f.tradedate, i.weight, i.active
  FROM {eff} f JOIN intervals i
    ON i.valid_from <= f.x AND (i.valid_to IS NULL OR f.x < i.valid_to)"""


def _weighted(eff: str) -> str:
    return f"""SELECT t.concept, c.tradedate,
    CASE WHEN coalesce(sum(a.weight), 0) = 0 THEN 0.0
         ELSE coalesce(sum(a.weight * r.pct_chg), 0.0) / sum(a.weight) END AS weighted_return
  FROM themes t CROSS JOIN cal c
  LEFT JOIN ({_aligned(eff)}) a ON a.concept = t.concept AND a.tradedate = c.tradedate AND a.active
  LEFT JOIN daily r ON r.tradedate = a.tradedate AND r.wind_code = a.wind_code
  GROUP BY t.concept, c.tradedate"""


DAILY_RETURNS = "WITH " + INDEX_CTES + "\nSELECT * FROM daily"

TRADING_CALENDAR = "WITH " + INDEX_CTES + "\nSELECT * FROM cal"

RETURNS_SCAN = """SELECT "DATETIME", wind_code, CASE WHEN isnan("PCT_CHG") THEN NULL ELSE "PCT_CHG" END AS "PCT_CHG"
FROM stock_returns"""

RETURNS_QUALITY = """SELECT "DATETIME" AS tradedate, wind_code, count(*) AS row_count,
  count(DISTINCT CASE WHEN NOT isnan("PCT_CHG") THEN "PCT_CHG" END) AS distinct_values,
  count(*) FILTER (WHERE "PCT_CHG" IS NULL OR isnan("PCT_CHG")) AS unusable
FROM stock_returns GROUP BY "DATETIME", wind_code
HAVING count(*) > 1 OR count(*) FILTER (WHERE "PCT_CHG" IS NULL OR isnan("PCT_CHG")) > 0"""

ALIGN_TO_CALENDAR = "WITH " + INDEX_CTES + f"""
SELECT concept, wind_code, tradedate, weight FROM ({_aligned('eff_event')}) WHERE active"""

CONCEPT_WEIGHTS = "WITH " + INDEX_CTES + f""",
aligned AS (SELECT * FROM ({_aligned('eff_event')}) WHERE active)
SELECT concept, wind_code, tradedate,
  CASE WHEN sum(weight) OVER (PARTITION BY concept, tradedate) <> 0
       THEN weight / sum(weight) OVER (PARTITION BY concept, tradedate) END AS share
FROM aligned"""

RETURN_CONTRIBUTIONS = "WITH " + INDEX_CTES + f""",
aligned AS (SELECT * FROM ({_aligned('eff_event')}) WHERE active)
SELECT a.concept, a.wind_code, a.tradedate, a.weight, r.pct_chg, a.weight * r.pct_chg AS contribution
FROM aligned a LEFT JOIN daily r ON r.tradedate = a.tradedate AND r.wind_code = a.wind_code"""

BUILD_PRICE_INDEX = "WITH " + INDEX_CTES + "\n" + _weighted("eff_event")

CONCEPT_RETURN = "WITH " + INDEX_CTES + "\n" + _weighted("eff_asof")

ALIGNMENT_GAP = "WITH " + INDEX_CTES + f""",
e AS ({_weighted('eff_event')}),
a AS ({_weighted('eff_asof')})
SELECT e.concept, e.tradedate, e.weighted_return AS event_day, a.weighted_return AS asof
FROM e JOIN a ON a.concept = e.concept AND a.tradedate = e.tradedate
WHERE CASE WHEN greatest(abs(e.weighted_return), abs(a.weighted_return)) <= 1e-12
           THEN abs(e.weighted_return - a.weighted_return) > 1e-9
           ELSE abs(e.weighted_return - a.weighted_return)
                > 1e-9 * greatest(abs(e.weighted_return), abs(a.weighted_return)) END"""

ELIGIBLE_CTES = INDEX_CTES + f""",
eligible AS (
  SELECT concept, tradedate, count(DISTINCT wind_code) AS active_members
  FROM ({_aligned('eff_event')}) WHERE active GROUP BY concept, tradedate
  HAVING count(DISTINCT wind_code) > [[threshold]]
)"""

ELIGIBLE_CONCEPTS = "WITH " + ELIGIBLE_CTES + "\nSELECT * FROM eligible"

ELIGIBLE_PRICE_INDEX = "WITH " + ELIGIBLE_CTES + f""",
idx AS ({_weighted('eff_event')})
SELECT i.* FROM idx i SEMI JOIN eligible e ON e.concept = i.concept AND e.tradedate = i.tradedate"""

INDEX_LEVEL = "WITH " + INDEX_CTES + f""",
idx AS ({_weighted('eff_event')})
SELECT concept, tradedate,
  [[base]] * product(1 + weighted_return / 100.0) OVER (PARTITION BY concept ORDER BY tradedate
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM idx"""

INDEX_SLICE = "WITH " + INDEX_CTES + f""",
idx AS ({_weighted('eff_event')})
SELECT tradedate, weighted_return FROM idx
WHERE concept = (SELECT min(concept) FROM themes) AND tradedate >= DATE '[[since]]'"""

INDEX_TABLE_SCAN = "WITH " + INDEX_CTES + f""",
idx AS ({_weighted('eff_event')})
SELECT tradedate, concept, weighted_return FROM idx"""
