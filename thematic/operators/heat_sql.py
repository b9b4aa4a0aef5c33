"""Reference SQL (DuckDB) for the heat queries and news linking."""

from thematic.operators.ingest_sql import strict_date
from thematic.sources.vendor_sql import HEAT_CTES

CLEAN_CTES = HEAT_CTES + f""",
heat_typed AS (
  SELECT concept_id, {strict_date('date')} AS tradedate,
    CASE WHEN isfinite(TRY_CAST(val1 AS DOUBLE)) THEN TRY_CAST(val1 AS DOUBLE) END AS hot_index,
    CASE WHEN isfinite(TRY_CAST(nullif(val2, '') AS DOUBLE)) THEN TRY_CAST(nullif(val2, '') AS DOUBLE) END AS concept_index,
    fetched_at, response_id, pos
  FROM heat_el
),
clean AS (
  SELECT h.concept_id, n.concept, h.tradedate, h.concept_index, h.hot_index FROM (
    SELECT *, row_number() OVER (PARTITION BY concept_id, tradedate
                                 ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
    FROM heat_typed WHERE tradedate IS NOT NULL) h
  LEFT JOIN theme_name n ON n.concept_id = h.concept_id
  WHERE rn = 1
),
band AS (
  SELECT *,
    CASE WHEN count(hot_index) OVER w = 20 THEN avg(hot_index) OVER w END AS mean,
    CASE WHEN count(hot_index) OVER w = 20 THEN stddev_samp(hot_index) OVER w END AS std
  FROM clean
  WINDOW w AS (PARTITION BY concept_id ORDER BY tradedate ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
signal AS (
  SELECT *, mean + 2 * std AS upper,
    CAST(coalesce(lag(hot_index) OVER s < lag(mean + 2 * std) OVER s AND hot_index > mean + 2 * std, false) AS INTEGER) AS signal
  FROM band WINDOW s AS (PARTITION BY concept_id ORDER BY tradedate)
),
lookup AS (SELECT name, arg_max(id, pos) AS id FROM catalog WHERE name IS NOT NULL GROUP BY name)"""


def hot_index_of(names: str) -> str:
    """The heat job for the names of relation ``names(name)`` over the whole range."""
    return f"""SELECT s.tradedate, l.name AS concept,
    last_value(s.concept_index IGNORE NULLS) OVER (PARTITION BY l.name ORDER BY s.tradedate
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS concept_index,
    s.hot_index, s.signal
  FROM (SELECT DISTINCT name FROM {names} WHERE name IS NOT NULL) q
  JOIN lookup l ON l.name = q.name
  JOIN signal s ON s.concept_id = l.id"""


CLEAN_HEAT = "WITH " + CLEAN_CTES + "\nSELECT concept_id, concept, tradedate, concept_index, hot_index FROM clean"

HEAT_RANGE = "WITH " + CLEAN_CTES + """
SELECT concept_id, concept, tradedate, concept_index, hot_index FROM clean
WHERE tradedate > CAST(DATE '[[anchor]]' - INTERVAL [[years]] YEAR AS DATE) AND tradedate <= DATE '[[anchor]]'"""

FORWARD_FILL = "WITH " + CLEAN_CTES + """
SELECT concept_id, tradedate,
  last_value(concept_index IGNORE NULLS) OVER (PARTITION BY concept_id ORDER BY tradedate
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS concept_index_filled,
  hot_index
FROM clean"""

BOLLINGER_BAND = "WITH " + CLEAN_CTES + "\nSELECT concept_id, tradedate, hot_index, mean, std, upper FROM signal"

SHIFT_SIGNAL = "WITH " + CLEAN_CTES + "\nSELECT concept_id, tradedate, signal FROM signal"

BUILD_HOT_INDEX = "WITH " + CLEAN_CTES + "\n" + hot_index_of("concept_catalog")

HOT_INDEX_ALL = "WITH " + CLEAN_CTES + "\n" + hot_index_of("catalog")

SIGNAL_POINTS = "WITH " + CLEAN_CTES + f""",
hot AS ({hot_index_of('concept_catalog')})
SELECT tradedate, concept, concept_index, hot_index FROM hot WHERE signal = 1"""

SIGNAL_NEWS = "WITH " + CLEAN_CTES + f""",
sig AS (
  SELECT l.name AS concept, l.id AS concept_id, s.tradedate
  FROM (SELECT DISTINCT name FROM catalog WHERE name IS NOT NULL) q
  JOIN lookup l ON l.name = q.name JOIN signal s ON s.concept_id = l.id
  WHERE s.signal = 1
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY news_id, concept_id ORDER BY fetched_at) AS rn
                 FROM concept_news) WHERE rn = 1
)
SELECT sig.concept, sig.tradedate, f.news_id, f.published_at, f.title
FROM sig JOIN firsts f ON f.concept_id = sig.concept_id AND CAST(f.published_at AS DATE) = sig.tradedate"""

NEWS_SCAN = "SELECT * FROM concept_news"

NEWS_DEDUP = """SELECT news_id, concept_id, published_at, title, content, source, url, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY news_id, concept_id ORDER BY fetched_at) AS rn FROM concept_news)
WHERE rn = 1"""

NEWS_ATTENTION = """SELECT concept_id, CAST(published_at AS DATE) AS tradedate, count(DISTINCT news_id) AS items
FROM concept_news GROUP BY concept_id, CAST(published_at AS DATE)"""

# The heat job for the flat catalogue's names, then for the catalogue responses' names.
STACKED_HOT_INDICES = ("WITH " + CLEAN_CTES + "\n" + hot_index_of("concept_catalog")
                       + "\nUNION ALL\n" + hot_index_of("catalog"))
