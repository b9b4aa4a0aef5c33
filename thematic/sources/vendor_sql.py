"""Reference SQL (DuckDB) for the vendor payload scans.

Each constant is one SELECT over views named like the landed tables
(``vendor_responses`` and friends); the tests run it in DuckDB and compare it
with the Spark job. The common table expressions are shared by the SQL of
later stages.
"""

# Distinct landed bodies and their envelope outcome.
ENVELOPE_CTES = """
resp AS (
  SELECT DISTINCT ON (response_id) response_id, endpoint, concept_id, request, fetched_at, body
  FROM vendor_responses ORDER BY response_id
),
env AS (
  SELECT response_id, endpoint, concept_id, request, fetched_at, body,
    CASE
      WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
      WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN json_exists(body, '$.flag')
           AND NOT coalesce(TRY_CAST(json_extract_string(body, '$.flag') AS DOUBLE) = 0, false) THEN 'auth_error'
      WHEN NOT coalesce(TRY_CAST(json_extract_string(body, '$.status_code') AS DOUBLE) = 0, false) THEN 'status_error'
      ELSE 'ok'
    END AS outcome
  FROM resp
)"""

# Catalogue entries numbered by response id, then array position.
CATALOG_CTES = ENVELOPE_CTES + """,
cat_resp AS (
  SELECT response_id, json_extract(body, '$.data') AS d
  FROM env WHERE endpoint = 'concept_all' AND outcome = 'ok'
),
cat_idx AS (
  SELECT response_id, d, unnest(range(CAST(CASE WHEN json_type(d) = 'ARRAY' THEN json_array_length(d) ELSE 0 END AS BIGINT))) AS i
  FROM cat_resp
),
catalog AS (
  SELECT
    CASE WHEN regexp_full_match(json_extract_string(d, '$[' || i || '].id'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(d, '$[' || i || '].id') AS BIGINT) END AS id,
    json_extract_string(d, '$[' || i || '].name') AS name,
    row_number() OVER (ORDER BY response_id, i) AS pos
  FROM cat_idx
),
theme_name AS (
  SELECT id AS concept_id, arg_max(name, pos) AS concept FROM catalog WHERE id IS NOT NULL GROUP BY id
)"""

# Symbols responses, their records and the per-response checks.
SYMBOLS_CTES = CATALOG_CTES + """,
sym AS (
  SELECT response_id, concept_id, outcome,
         CASE WHEN outcome = 'ok' AND json_type(json_extract(body, '$.data.symbols')) = 'ARRAY'
              THEN json_extract(body, '$.data.symbols') END AS s
  FROM env WHERE endpoint = 'symbols'
),
sym_idx AS (
  SELECT response_id, concept_id, s, unnest(range(CAST(json_array_length(s) AS BIGINT))) AS pos FROM sym WHERE s IS NOT NULL
),
rec AS (
  SELECT response_id, concept_id, CAST(pos AS INTEGER) AS pos,
    json_extract_string(s, '$[' || pos || '].code') AS code,
    json_extract_string(s, '$[' || pos || '].name') AS name,
    json_extract_string(s, '$[' || pos || '].conceptSimilarity') AS "conceptSimilarity",
    json_extract_string(s, '$[' || pos || '].isvalid') AS isvalid,
    json_extract_string(s, '$[' || pos || '].addDate') AS "addDate",
    json_extract_string(s, '$[' || pos || '].delDate') AS "delDate"
  FROM sym_idx
)"""

HEAT_CTES = CATALOG_CTES + """,
heat_resp AS (
  SELECT response_id, concept_id, fetched_at, json_extract(body, '$.data') AS d
  FROM env WHERE endpoint = 'heat' AND outcome = 'ok'
),
heat_idx AS (
  SELECT response_id, concept_id, fetched_at, d,
         unnest(range(CAST(CASE WHEN json_type(d) = 'ARRAY' THEN json_array_length(d) ELSE 0 END AS BIGINT))) AS pos
  FROM heat_resp
),
heat_el AS (
  SELECT response_id, concept_id, fetched_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(d, '$[' || pos || '].date') AS date,
    json_extract_string(d, '$[' || pos || '].val1') AS val1,
    json_extract_string(d, '$[' || pos || '].val2') AS val2
  FROM heat_idx
)"""

ENVELOPE_CHECK = "WITH " + ENVELOPE_CTES + """
SELECT response_id, endpoint, concept_id, outcome,
  CASE outcome WHEN 'auth_error' THEN json_extract_string(body, '$.msg')
               WHEN 'status_error' THEN json_extract_string(body, '$.status_msg') END AS message,
  CASE WHEN outcome = 'ok' AND json_type(body, '$.data') <> 'NULL' THEN CAST(json_extract(body, '$.data') AS VARCHAR) END AS data
FROM env"""

RESPONSE_AUDIT = "WITH " + ENVELOPE_CTES + """
SELECT endpoint, outcome, count(DISTINCT response_id) AS responses, count(DISTINCT concept_id) AS concepts
FROM env GROUP BY endpoint, outcome"""

CATALOG_SCAN = "WITH " + CATALOG_CTES + "\nSELECT id, name, pos FROM catalog"

SYMBOLS_SCAN = "WITH " + SYMBOLS_CTES + "\nSELECT * FROM rec"

HEAT_SCAN = "WITH " + HEAT_CTES + "\nSELECT * FROM heat_el"
