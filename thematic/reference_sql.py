"""Filling the parameters of reference SQL.

Reference SQL texts mark parameters as ``[[name]]``; :func:`render` replaces
each with the given value as plain text (dates and times are written inside
quotes in the SQL itself).
"""

from __future__ import annotations


def render(sql: str, **params) -> str:
    """``sql`` with every ``[[name]]`` replaced by ``str(params[name])``."""
    for name, value in params.items():
        sql = sql.replace(f"[[{name}]]", str(value))
    if "[[" in sql:
        missing = sql[sql.index("[["):].split("]]")[0] + "]]"
        raise KeyError(f"reference SQL parameter {missing} was not given")
    return sql


def reference_queries() -> dict[str, str]:
    """Reference SQL of every job that has one, keyed by job name, with the jobs' default parameters."""
    from thematic import jobs
    from thematic.operators import catalog_sql as cs, heat_sql as hs, index_sql as xs, ingest_sql
    from thematic.operators import membership_sql as ms
    from thematic.sources import vendor_sql

    p = {"run_time": jobs.RUN_TIME, "first_run": jobs.RUN_TIME, "second_run": jobs.SECOND_RUN_TIME,
         "as_of": jobs.SNAPSHOT_DATE,
         "first": jobs.EARLIER_SNAPSHOT_DATE, "second": jobs.LATER_SNAPSHOT_DATE,
         "start": jobs.MONTHLY_START, "end": jobs.MONTHLY_END,
         "threshold": jobs.ELIGIBLE_THRESHOLD, "base": 100.0, "since": jobs.SLICE_FROM,
         "anchor": jobs.HEAT_ANCHOR, "years": int(jobs.HEAT_TOKEN.removesuffix("year"))}
    sql = {
        "envelope_check": vendor_sql.ENVELOPE_CHECK,
        "response_audit": vendor_sql.RESPONSE_AUDIT,
        "catalog_scan": vendor_sql.CATALOG_SCAN,
        "symbols_scan": vendor_sql.SYMBOLS_SCAN,
        "heat_scan": vendor_sql.HEAT_SCAN,
        "normalize_status": ingest_sql.NORMALIZE_STATUS,
        "concept_quarantine": ingest_sql.CONCEPT_QUARANTINE,
        "build_status_log": ingest_sql.STATUS_LOG,
        "events_as_of": ms.EVENTS_AS_OF,
        "distinct_concepts": ms.DISTINCT_CONCEPTS,
        "concept_stocks": ms.CONCEPT_STOCKS,
        "stock_concepts": ms.STOCK_CONCEPTS,
        "members_except": ms.MEMBERS_EXCEPT,
        "latest_status": ms.LATEST_STATUS,
        "rule_disagreement": ms.RULE_DISAGREEMENT,
        "membership_changes": ms.MEMBERSHIP_CHANGES,
        "daily_pair_changes": ms.DAILY_PAIR_CHANGES,
        "running_membership": ms.RUNNING_MEMBERSHIP,
        "similarity_state": ms.SIMILARITY_STATE,
        "build_maps": ms.BUILD_MAPS,
        "monthly_maps": ms.MONTHLY_MAPS,
        "month_ends": ms.MONTH_ENDS,
        "returns_scan": xs.RETURNS_SCAN,
        "daily_returns": xs.DAILY_RETURNS,
        "trading_calendar": xs.TRADING_CALENDAR,
        "returns_quality": xs.RETURNS_QUALITY,
        "align_to_calendar": xs.ALIGN_TO_CALENDAR,
        "concept_weights": xs.CONCEPT_WEIGHTS,
        "return_contributions": xs.RETURN_CONTRIBUTIONS,
        "build_price_index": xs.BUILD_PRICE_INDEX,
        "concept_return": xs.CONCEPT_RETURN,
        "alignment_gap": xs.ALIGNMENT_GAP,
        "eligible_concepts": xs.ELIGIBLE_CONCEPTS,
        "eligible_price_index": xs.ELIGIBLE_PRICE_INDEX,
        "index_level": xs.INDEX_LEVEL,
        "index_slice": xs.INDEX_SLICE,
        "index_table_scan": xs.INDEX_TABLE_SCAN,
        "clean_heat": hs.CLEAN_HEAT,
        "heat_range": hs.HEAT_RANGE,
        "forward_fill": hs.FORWARD_FILL,
        "bollinger_band": hs.BOLLINGER_BAND,
        "shift_signal": hs.SHIFT_SIGNAL,
        "build_hot_index": hs.BUILD_HOT_INDEX,
        "hot_index_all": hs.HOT_INDEX_ALL,
        "stacked_hot_indices": hs.STACKED_HOT_INDICES,
        "signal_points": hs.SIGNAL_POINTS,
        "signal_news": hs.SIGNAL_NEWS,
        "news_scan": hs.NEWS_SCAN,
        "news_dedup": hs.NEWS_DEDUP,
        "catalog_csv_scan": cs.CATALOG_CSV_SCAN,
        "concept_lookup": cs.CONCEPT_LOOKUP,
        "catalog_reconcile": cs.CATALOG_RECONCILE,
        "status_sink": ingest_sql.STATUS_SINK,
        "status_log_overwrite": ingest_sql.STATUS_LOG,
        "status_log_restart": ingest_sql.STATUS_LOG,
        "snapshot_sink": ms.SNAPSHOT_SINK,
        "status_log_stream": ingest_sql.STATUS_LOG,
        "hot_index_stream": hs.HOT_INDEX_ALL,
        "price_index_stream": xs.BUILD_PRICE_INDEX,
        "news_stream_dedup": hs.NEWS_DEDUP,
        "theme_turnover": ms.THEME_TURNOVER,
        "news_attention": hs.NEWS_ATTENTION,
    }
    return {name: render(text, **p) for name, text in sql.items() if text is not None}

