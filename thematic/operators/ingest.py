"""From vendor symbol records to the typed membership event log.

One vendor record makes one event:

* ``tradedate`` is ``addDate``, or ``delDate`` only when ``addDate`` is null, so
  a removal that carries both dates is dated at its add date; an empty string
  is not null, does not fall back, and gives a null date.
* ``similarity`` is ``conceptSimilarity`` as a finite number, else 0.
* ``isvalid`` 1 becomes the added label and 0 the removed label; any other value
  passes through as text.

A theme whose payloads fail anywhere is rejected whole (see
:func:`concept_quarantine`), so a half-read theme never reaches the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from thematic import schemas
from thematic.execution import stored
from thematic.functions import is_bad_date_text, lenient_double, parse_ymd, wall_clock
from thematic.operators.catalog import theme_entries, theme_names
from thematic.sources import vendor


def event_status(isvalid: Column) -> Column:
    """Status label of a vendor ``isvalid`` text: 1 added, 0 removed, anything else unchanged."""
    return (F.when(isvalid == F.lit("1"), F.lit(schemas.ADDED))
            .when(isvalid == F.lit("0"), F.lit(schemas.REMOVED))
            .otherwise(isvalid))


def event_date(add_date: Column, del_date: Column) -> Column:
    """Event date: ``addDate`` when present (even if blank), else ``delDate``, read strictly."""
    return parse_ymd(F.when(add_date.isNotNull(), add_date).otherwise(del_date))


def typed_event(record: Column | None = None) -> dict[str, Column]:
    """Typed event columns of a symbol record, by output name."""
    leaf = (lambda n: F.col(n)) if record is None else (lambda n: record[n])
    return {
        "wind_code": leaf("code"),
        "sec_name": leaf("name"),
        "tradedate": event_date(leaf("addDate"), leaf("delDate")),
        "similarity": lenient_double(leaf("conceptSimilarity")),
        "status": event_status(leaf("isvalid")),
    }


def normalize_status(symbol_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Raw symbol records typed as events, before any rejection.

    ``concept`` is the catalogue name of the record's theme id (the highest
    ``pos`` entry when an id repeats; null when the catalogue lacks the id).
    """
    names = theme_names(catalog_entries)
    ev = typed_event()
    return (symbol_records.join(names, "concept_id", "left")
            .select("response_id", "pos",
                    *[ev[c].alias(c) for c in ("wind_code", "sec_name", "tradedate", "similarity")],
                    "concept", ev["status"].alias("status")))


def symbol_checks(payloads: DataFrame) -> DataFrame:
    """Per distinct symbols response: outcome and the checks that can reject its theme.

    ``n`` is its number of records, ``empty`` marks an ok payload whose
    ``data.symbols`` is missing, null, not an array or empty, and ``bad_dates``
    counts records with an unreadable ``addDate`` or ``delDate``. The checks run
    on the parsed arrays directly, without exploding them.
    """
    symbols = F.col("symbols")
    is_ok = F.col("outcome") == vendor.OK
    has = is_ok & symbols.isNotNull()
    bad = F.filter(symbols, lambda r: is_bad_date_text(r["addDate"]) | is_bad_date_text(r["delDate"]))
    return payloads.select(
        "response_id", "concept_id", "fetched_at", "outcome",
        F.when(has, F.size(symbols)).otherwise(F.lit(0)).alias("n"),
        (is_ok & (symbols.isNull() | (F.when(has, F.size(symbols)) == 0))).alias("empty"),
        F.when(has, F.size(bad)).otherwise(F.lit(0)).alias("bad_dates"),
    )


def concept_quarantine(payloads: DataFrame) -> DataFrame:
    """Accept or reject each theme id that has symbols responses, with the reason.

    ``payloads`` are :func:`thematic.sources.vendor.symbol_payloads` rows. A theme
    is rejected with its responses' envelope outcome when any of them failed
    (malformed before auth_error before status_error); else with ``no_symbols``
    when any ok payload holds no records; else with ``bad_date`` when any record
    carries an unreadable date. ``records`` counts the records of its ok
    responses.
    """
    per = symbol_checks(payloads)
    labels = F.array(*[F.lit(o) for o in vendor.OUTCOME_PRIORITY])
    agg = per.groupBy("concept_id").agg(
        F.min(F.when(F.col("outcome") != vendor.OK, F.array_position(labels, F.col("outcome")))).alias("worst"),
        F.max(F.col("empty").cast("int")).alias("any_empty"),
        F.sum("bad_dates").alias("bad_dates"),
        F.sum("n").cast("long").alias("records"),
    )
    reason = (F.when(F.col("worst").isNotNull(), F.element_at(labels, F.col("worst").cast("int")))
              .when(F.col("any_empty") == 1, F.lit("no_symbols"))
              .when(F.col("bad_dates") > 0, F.lit("bad_date")))
    return (agg.withColumn("reason", reason)
            .select("concept_id",
                    F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                    "reason", "records"))


def status_log_from(payloads: DataFrame, catalog_entries: DataFrame, run_time) -> DataFrame:
    """The event log from parsed symbols payloads and catalogue entries.

    Each catalogue entry ``(id, name)`` takes the records of all symbols
    responses of that id, under that name; a name listed under two ids gets the
    records of both, numbered together. Themes rejected by
    :func:`concept_quarantine` contribute nothing. ``seq`` numbers a name's rows
    1, 2, ... by response id, then array position. It is built from
    per-response offsets, so no single task ever holds a whole theme.
    """
    # Entries only meet per-response rows here (both small), so the planner picks the join.
    entries = (theme_entries(catalog_entries)
               .select(F.col("id").alias("concept_id"), F.col("name").alias("concept")))
    accepted = concept_quarantine(payloads).filter(F.col("status") == "accepted").select("concept_id")
    sizes = (symbol_checks(payloads).filter(F.col("outcome") == vendor.OK)
             .join(accepted, "concept_id", "left_semi")
             .join(entries, "concept_id")
             .select("concept", "concept_id", "response_id", "n"))
    before = Window.partitionBy("concept").orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("concept", "concept_id", "response_id",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    ev = typed_event()
    return (vendor.symbol_records(payloads).join(offsets, ["concept_id", "response_id"])
            .select(*[ev[c].alias(c) for c in ("wind_code", "sec_name", "tradedate", "similarity")],
                    "concept", ev["status"].alias("status"),
                    wall_clock(run_time).alias("updatetime"),
                    (F.col("offset") + F.col("pos") + 1).cast("long").alias("seq")))


def status_log(responses: DataFrame, run_time) -> DataFrame:
    """The membership event log of landed responses (see :func:`status_log_from`).

    The parsed symbols payloads feed three branches (checks, offsets, records),
    so they are stored once instead of parsing every body three times.
    """
    payloads = stored(vendor.symbol_payloads(responses), "symbol_payloads")
    return status_log_from(payloads, vendor.catalog_scan(responses), run_time)


def log_as_known(responses: DataFrame) -> DataFrame:
    """The event log on two time axes: each event with the periods in which it was known.

    Returns ``concept, wind_code, sec_name, tradedate, similarity, status, copies, known_from, known_to``. From
    ``known_from`` until before ``known_to`` (null: still), the log built from what had landed by
    then holds the event ``copies`` times.

    An event is known once its response and its theme's catalogue entry have landed, and until a
    response lands that rejects the theme, since a theme with a failed response stays out.
    Periods are summed from these starts and ends, one row each, so no log is ever rebuilt for a past moment.
    """
    payloads = stored(vendor.symbol_payloads(responses), "symbol_payloads")
    listed = (vendor.catalog_listings(responses).filter(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("concept_id"), F.col("name").alias("concept")).agg(F.min("fetched_at").alias("listed_at")))
    failed = (symbol_checks(payloads).filter((F.col("outcome") != vendor.OK) | F.col("empty") | (F.col("bad_dates") > 0))
              .groupBy("concept_id").agg(F.min("fetched_at").alias("rejected_at")))
    themes = listed.join(failed, "concept_id", "left")
    ev = typed_event()
    landed = payloads.select("response_id", "fetched_at")
    event = ["concept", "wind_code", "sec_name", "tradedate", "similarity", "status"]
    known = (vendor.symbol_records(payloads).select("concept_id", "response_id", *[ev[c].alias(c) for c in event[1:]])
             .join(landed, "response_id").join(themes, "concept_id")
             .withColumn("since", F.greatest("fetched_at", "listed_at"))
             .filter(F.col("rejected_at").isNull() | (F.col("since") < F.col("rejected_at"))))
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("rejected_at").alias("at"), F.lit(-1).alias("change")))
    changes = (known.select(*event, F.inline(ends)).filter(F.col("at").isNotNull())
               .groupBy(*event, "at").agg(F.sum("change").alias("change")).filter(F.col("change") != 0))
    order = Window.partitionBy(*event).orderBy("at")
    return (changes.withColumn("copies", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("known_to", F.lead("at").over(order)).filter(F.col("copies") > 0)
            .select(*event, "copies", F.col("at").alias("known_from"), "known_to"))
