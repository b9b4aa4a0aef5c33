"""Vendor response payloads: the envelope check and the three payload scans.

Each landed row holds one raw response body::

    {"flag": 0, "msg": ..., "status_code": 0, "status_msg": ..., "data": ...}

Bodies are parsed once, with every leaf read as text, so that one odd value
never nulls its neighbours; typing happens later in the operators. Identical
re-landed rows share a ``response_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from thematic.functions import digits_to_long

OK = "ok"
MALFORMED = "malformed"
AUTH_ERROR = "auth_error"
STATUS_ERROR = "status_error"
# Order in which a theme's failed responses name its rejection reason.
OUTCOME_PRIORITY = [MALFORMED, AUTH_ERROR, STATUS_ERROR]

_CORRUPT = "_corrupt_record"


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


SYMBOL_FIELDS = ["code", "name", "conceptSimilarity", "isvalid", "addDate", "delDate"]
HEAT_FIELDS = ["date", "val1", "val2"]
CATALOG_DATA = T.ArrayType(_text_struct("id", "name"))
SYMBOLS_DATA = T.StructType([T.StructField("symbols", T.ArrayType(_text_struct(*SYMBOL_FIELDS)))])
HEAT_DATA = T.ArrayType(_text_struct(*HEAT_FIELDS))
NEWS_DATA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def landed_once(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``: re-landed copies are identical, so any copy serves."""
    return responses.dropDuplicates(["response_id"])


def _envelope_schema(data_type: T.DataType | None) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in ("flag", "msg", "status_code", "status_msg")]
    if data_type is not None:
        fields.append(T.StructField("data", data_type))
    fields.append(T.StructField(_CORRUPT, T.StringType()))
    return T.StructType(fields)


def _is_zero(text: Column) -> Column:
    return F.coalesce(text.try_cast("double") == F.lit(0.0), F.lit(False))


def _elements(text: Column, element: T.DataType) -> Column:
    """A JSON array's elements, each parsed on its own, so that an odd one is null alone."""
    return F.transform(F.from_json(text, T.ArrayType(T.StringType())), lambda one: F.from_json(one, element))


def _payload(data_type: T.DataType, text: Column) -> Column:
    """The body's ``data`` as ``data_type``; ``text`` is its JSON text.

    One element of another kind makes Spark null the whole array; only then are
    the elements parsed one by one.
    """
    typed = F.from_json("body", T.StructType([T.StructField("data", data_type)]))["data"]
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StructType):
        return F.coalesce(typed, _elements(text, data_type.elementType))
    if isinstance(data_type, T.StructType):
        inner = F.from_json(text, T.StructType([T.StructField(f.name, T.StringType()) for f in data_type]))
        return F.struct(*[F.coalesce(typed[f.name], _elements(inner[f.name], f.dataType.elementType)).alias(f.name)
                          for f in data_type])
    return typed


def open_envelopes(responses: DataFrame, data_type: T.DataType | None = T.StringType(),
                   endpoint: str | None = None) -> DataFrame:
    """Classify each distinct landed body by the vendor envelope.

    ``outcome`` is ``malformed`` for a null body or text that is not a JSON
    object; else ``auth_error`` when ``flag`` is present and not 0 (an absent
    flag passes); else ``status_error`` when ``status_code`` is absent or not 0;
    else ``ok``. ``message`` is ``msg`` or ``status_msg`` of a failure. ``data`` is
    the payload of ``ok`` rows parsed as ``data_type`` (a string type keeps it as
    JSON text; ``None`` skips it). Only ``endpoint`` rows are read when given.
    """
    rows = responses if endpoint is None else responses.filter(F.col("endpoint") == F.lit(endpoint))
    # The outcome depends on the envelope alone, whatever the payload holds.
    env = F.from_json("body", _envelope_schema(None if data_type is None else T.StringType()),
                      {"columnNameOfCorruptRecord": _CORRUPT})
    parsed = landed_once(rows).select(
        "response_id", "endpoint", "concept_id", "request", "fetched_at", "body", env.alias("_e"))
    e = F.col("_e")
    # Blank text and text behind the object pass the parser; as the one element of an array they don't.
    one = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    malformed = F.col("body").isNull() | e[_CORRUPT].isNotNull() | ~F.coalesce(one, F.lit(False))
    # A JSON null flag parses like an absent one; only then look at the keys.
    flag_present = F.when(e["flag"].isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.array_contains(F.json_object_keys("body"), "flag"), F.lit(False)))
    outcome = (F.when(malformed, F.lit(MALFORMED))
               .when(flag_present & ~_is_zero(e["flag"]), F.lit(AUTH_ERROR))
               .when(~_is_zero(e["status_code"]), F.lit(STATUS_ERROR))
               .otherwise(F.lit(OK)))
    out = parsed.withColumn("outcome", outcome)
    message = (F.when(F.col("outcome") == AUTH_ERROR, e["msg"])
               .when(F.col("outcome") == STATUS_ERROR, e["status_msg"]))
    cols = ["response_id", "endpoint", "concept_id", "request", "fetched_at", "outcome", message.alias("message")]
    if data_type is not None:
        data = e["data"] if isinstance(data_type, T.StringType) else _payload(data_type, e["data"])
        if isinstance(data_type, T.StringType):
            # A payload that is itself a text comes without its quotes.
            member = F.try_variant_get(F.try_parse_json("body"), "$.data", "variant")
            data = F.when(F.substring(data, 1, 1).isin("[", "{") | (F.schema_of_variant(member) != "STRING"), data).otherwise(F.to_json(member))
        cols.append(F.when(F.col("outcome") == OK, data).alias("data"))
    return out.select(*cols)


def envelope_check(responses: DataFrame) -> DataFrame:
    """Every distinct landed body with its outcome, message and payload as JSON text."""
    return open_envelopes(responses).select(
        "response_id", "endpoint", "concept_id", "outcome", "message", "data")


def response_audit(responses: DataFrame) -> DataFrame:
    """Health report of the landing: responses and themes per endpoint and outcome."""
    return (open_envelopes(responses, data_type=None)
            .groupBy("endpoint", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.countDistinct("concept_id").alias("concepts")))


def catalog_scan(responses: DataFrame) -> DataFrame:
    """Catalogue entries of every ``ok`` catalogue response.

    ``id`` is the entry's id text as bigint (null unless all digits), ``name`` is
    exactly as sent, and ``pos`` numbers all entries 1, 2, ... by response id,
    then array position. Repeated names and ids are kept.

    Each response's offset (entries in earlier responses) comes from a scalar
    subquery holding one ``(response_id, size)`` pair per catalogue response,
    so numbering needs no window over the entries and no join.
    """
    ok = (open_envelopes(responses, CATALOG_DATA, endpoint="concept_all")
          .filter(F.col("outcome") == OK).select("response_id", "data"))
    sizes = ok.select(F.collect_list(F.struct(
        F.col("response_id").alias("rid"), F.coalesce(F.size("data"), F.lit(0)).cast("long").alias("n")))).scalar()
    offset = F.aggregate(F.filter("sizes", lambda s: s["rid"] < F.col("response_id")), F.lit(0).cast("long"),
                         lambda acc, s: acc + s["n"])
    entries = (ok.withColumn("sizes", sizes)
               .select("response_id", offset.alias("offset"), F.posexplode("data").alias("p", "entry")))
    return entries.select(digits_to_long(F.col("entry.id")).alias("id"),
                          F.col("entry.name").alias("name"),
                          (F.col("offset") + F.col("p") + 1).cast("long").alias("pos"))


def catalog_listings(responses: DataFrame) -> DataFrame:
    """``(id, name, fetched_at)``: every entry of every ``ok`` catalogue response, with its landing time."""
    return (open_envelopes(responses, CATALOG_DATA, endpoint="concept_all").filter(F.col("outcome") == OK)
            .select("fetched_at", F.explode("data").alias("entry"))
            .select(digits_to_long(F.col("entry.id")).alias("id"), F.col("entry.name").alias("name"), "fetched_at"))


def symbol_payloads(responses: DataFrame) -> DataFrame:
    """One row per distinct symbols response: its outcome and parsed ``data.symbols`` array.

    ``symbols`` is null unless the envelope is ok and ``data.symbols`` is an array.
    """
    env = open_envelopes(responses, SYMBOLS_DATA, endpoint="symbols")
    return env.select("response_id", "concept_id", "fetched_at", "outcome",
                      F.col("data.symbols").alias("symbols"))


def symbol_records(payloads: DataFrame) -> DataFrame:
    """Explode :func:`symbol_payloads` rows into one row per record, leaves as text."""
    return (payloads.filter(F.col("outcome") == OK)
            .select("response_id", "concept_id", F.posexplode("symbols").alias("pos", "r"))
            .select("response_id", "concept_id", F.col("pos").cast("int").alias("pos"),
                    *[F.col("r")[c].alias(c) for c in SYMBOL_FIELDS]))


def symbols_scan(responses: DataFrame) -> DataFrame:
    """One row per symbol record of every ``ok`` symbols response.

    ``pos`` is the 0-based array position; the six leaves stay text exactly as
    sent (JSON numbers as their digits, JSON null or an absent key as null).
    Bodies whose ``data.symbols`` is missing or not an array give no rows.
    """
    return symbol_records(symbol_payloads(responses))


def heat_scan(responses: DataFrame) -> DataFrame:
    """One row per daily element of every ``ok`` heat response, leaves as text.

    No parsing and no de-duplication across responses: a day fetched twice
    appears twice.
    """
    ok = (open_envelopes(responses, HEAT_DATA, endpoint="heat")
          .filter(F.col("outcome") == OK))
    return (ok.select("response_id", "concept_id", "fetched_at",
                      F.posexplode("data").alias("pos", "h"))
            .select("response_id", "concept_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    *[F.col("h")[c].alias(c) for c in HEAT_FIELDS]))


def news_payload_scan(responses: DataFrame, data_type: T.DataType = NEWS_DATA,
                      endpoint: str = "news") -> DataFrame:
    """Records of ``ok`` news responses, parsed with the caller's schema and passed through."""
    ok = (open_envelopes(responses, data_type, endpoint=endpoint)
          .filter(F.col("outcome") == OK))
    return ok.select("response_id", "concept_id", F.posexplode("data").alias("pos", "record"))
