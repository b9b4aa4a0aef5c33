"""Runnable jobs over a folder of landed tables.

Each job takes a session and the folder holding ``vendor_responses.parquet``,
``stock_returns.parquet``, ``concept_catalog.parquet`` and
``concept_news.parquet``, and returns its result as a DataFrame. Jobs with
sinks write fresh tables under the session's shared work folder
(``spark.checkpoint.dir``) and return what they read back. Parameters have
defaults so that every job can run as is; pass others by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from thematic import schemas
from thematic.execution import exact_names, fresh_dir, stored, work_dir
from thematic.functions import in_range
from thematic.operators import catalog as cat
from thematic.operators import factors
from thematic.operators import heat as ht
from thematic.operators import index as ix
from thematic.operators import ingest
from thematic.operators import membership as mem
from thematic.operators import news as nw
from thematic.operators import quality
from thematic.operators.levels import level_shifts
from thematic.operators.lineage import theme_lineage as _lineage
from thematic.operators.reshape import union_batches
from thematic.plans import hot_index as hot
from thematic.plans import maps
from thematic.plans import price_index as pix
from thematic.plans.refresh import ThemeTables
from thematic.plans.status_log import IncrementalStatusLog, build_status_log as _build_log, replace_status_log
from thematic.sources import sinks, tables, vendor
from thematic.streaming import jobs as sj, runner

# Default parameters: a fixed run time keeps reruns repeatable; ranges of None
# cover every day in the data.
RUN_TIME = "2025-01-06 00:00:00"
SECOND_RUN_TIME = "2025-01-07 00:00:00"
SNAPSHOT_DATE = "2023-06-30"
EARLIER_SNAPSHOT_DATE = "2022-12-31"
LATER_SNAPSHOT_DATE = "2023-12-31"
MONTHLY_START, MONTHLY_END = "2014-01-01", "2024-12-31"
HEAT_TOKEN, HEAT_ANCHOR = "1year", "2024-06-30"
SLICE_FROM = "2024-01-01"
ELIGIBLE_THRESHOLD = 10
REFRESH_START, REFRESH_MIDDLE, REFRESH_END = "2020-01-01", "2023-06-30", "2024-12-31"
REFRESH_LANDED_BY = "2025-01-03 03:00:00"


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_responses(spark, tables.table_path(root, "vendor_responses"))


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_returns(spark, tables.table_path(root, "stock_returns"))


def _news(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_news(spark, tables.table_path(root, "concept_news"))


def _flat_catalog(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_catalog_table(spark, tables.table_path(root, "concept_catalog"))


def _log(spark: SparkSession, root: str, run_time=RUN_TIME, checkpointed: bool = False) -> DataFrame:
    """The event log of the landed responses.

    Jobs that branch from the log several times (themes, intervals, event days,
    or several writes) ask for it ``checkpointed``: it is then written once to
    the shared work folder, so the payloads are parsed once per job and a lost
    executor recomputes from the written log, not from raw bodies. Jobs with a
    single path from the log use it as a plain plan.
    """
    log = _build_log(_responses(spark, root), run_time)
    if not checkpointed:
        return log
    work_dir(spark)
    return log.checkpoint(eager=True)


def _index_inputs(spark: SparkSession, root: str, start=None, end=None) -> pix.IndexInputs:
    return pix.IndexInputs.of(_log(spark, root, checkpointed=True), _returns(spark, root), start, end)


# Ingestion ----------------------------------------------------------------

def envelope_check(spark, root):
    """Every distinct landed body classified by the vendor envelope."""
    return vendor.envelope_check(_responses(spark, root))


def response_audit(spark, root):
    """Landed responses and themes per endpoint and envelope outcome."""
    return vendor.response_audit(_responses(spark, root))


def catalog_scan(spark, root):
    """Catalogue entries of the landed catalogue responses, position kept."""
    return vendor.catalog_scan(_responses(spark, root))


def catalog_csv_scan(spark, root):
    """The flat catalogue read with its declared schema."""
    return _flat_catalog(spark, root)


def catalog_reconcile(spark, root):
    """Ids whose names differ between the flat catalogue and the catalogue responses."""
    return cat.catalog_reconcile(_flat_catalog(spark, root), vendor.catalog_scan(_responses(spark, root)))


def concept_lookup(spark, root, names=None):
    """Resolve the given names, or every flat-catalogue name, against the catalogue responses."""
    names = cat.names_frame(spark, _flat_catalog(spark, root).select("name") if names is None else names)
    return cat.concept_lookup(vendor.catalog_scan(_responses(spark, root)), names)


def symbols_scan(spark, root):
    """Symbol records of every ok symbols response, leaves as text."""
    return vendor.symbols_scan(_responses(spark, root))


def heat_scan(spark, root):
    """Daily elements of every ok heat response, leaves as text."""
    return vendor.heat_scan(_responses(spark, root))


def normalize_status(spark, root):
    """Symbol records typed as membership events, before any rejection."""
    responses = _responses(spark, root)
    return ingest.normalize_status(vendor.symbols_scan(responses), vendor.catalog_scan(responses))


def concept_quarantine(spark, root):
    """Themes accepted or rejected by their symbols payloads, with the reason."""
    return ingest.concept_quarantine(vendor.symbol_payloads(_responses(spark, root)))


def build_status_log(spark, root, run_time=RUN_TIME, location=None):
    """The membership event log, appended to the status table in ``location`` and read back.

    The rejected themes are written beside it with their reasons, for this run.
    Without a location the tables are new ones in the work folder.
    """
    base = location or fresh_dir(spark, "status_log")
    sinks.write_status_log(_log(spark, root, run_time), f"{base}/log")
    (concept_quarantine(spark, root).filter(F.col("status") == "rejected")
     .withColumn("updatetime", F.lit(str(run_time))).write.mode("append").parquet(f"{base}/quarantine"))
    return sinks.read_status_log(spark, f"{base}/log")


def status_sink(spark, root, first_run=RUN_TIME, second_run=SECOND_RUN_TIME):
    """Two runs appended to one status table: every event twice, once per run time."""
    path = fresh_dir(spark, "status_sink")
    responses = _responses(spark, root)
    sinks.write_status_log(_build_log(responses, first_run), path)
    sinks.write_status_log(_build_log(responses, second_run), path)
    return sinks.read_status_log(spark, path)


def status_log_overwrite(spark, root, run_time=RUN_TIME, table="status_log_current"):
    """Run the log build twice, each time replacing the stored log; the table holds one run."""
    base = fresh_dir(spark, "status_log_versions")
    log = _log(spark, root, run_time)
    replace_status_log(spark, log, table, base)
    replace_status_log(spark, log, table, base)
    return spark.table(table)


def log_as_known(spark, root):
    """The event log with the periods in which each event was known."""
    return ingest.log_as_known(_responses(spark, root))


def status_log_restart(spark, root, run_time=RUN_TIME, batch_responses=1000, location=None):
    """Build the log in batches of rising response id; a later run with the same ``location`` resumes."""
    base = location or fresh_dir(spark, "status_log_incremental")
    log = IncrementalStatusLog(spark, f"{base}/table", f"{base}/state", run_time)
    log.run_in_order(_responses(spark, root), batch_responses)
    return log.read()


def scheduled_refresh(spark, root, start=REFRESH_START, middle=REFRESH_MIDDLE, end=REFRESH_END, landed_by=REFRESH_LANDED_BY,
                      run_time=RUN_TIME, location=None):
    """Two scheduled updates of all tables: theme returns and heat side by side after the second.

    The first sees the responses landed by ``landed_by`` and the returns up to
    ``middle``; the second sees everything and revises what the first stored.
    """
    lasting = ThemeTables(spark, location or fresh_dir(spark, "theme_tables"), run_time)
    responses, returns = _responses(spark, root), _returns(spark, root)
    lasting.refresh(responses.filter(F.col("fetched_at") <= F.lit(landed_by).cast("timestamp_ntz")),
                    returns.filter(in_range("DATETIME", None, middle)), start, middle)
    lasting.refresh(responses, returns, start, end)
    return lasting.returns_and_heat()


# Membership ---------------------------------------------------------------

def events_as_of(spark, root, as_of=SNAPSHOT_DATE, concept=None, status=None):
    """Events dated on or before a date."""
    return mem.events_as_of(_log(spark, root), as_of, concept, status)


def distinct_concepts(spark, root):
    """Themes present in the log."""
    return mem.distinct_concepts(_log(spark, root))


def concept_stocks(spark, root, as_of=SNAPSHOT_DATE):
    """Each theme's members on a date by set difference."""
    return mem.concept_stocks(mem.events_as_of(_log(spark, root), as_of))


def stock_concepts(spark, root, as_of=SNAPSHOT_DATE):
    """Each stock's themes on a date by latest event."""
    return mem.stock_concepts(mem.events_as_of(_log(spark, root), as_of))


def members_except(spark, root, as_of=SNAPSHOT_DATE):
    """Pairs ever added and never removed by a date."""
    return mem.members_except(mem.events_as_of(_log(spark, root), as_of))


def latest_status(spark, root, as_of=SNAPSHOT_DATE):
    """Latest event of each pair by a date."""
    return mem.latest_status(mem.events_as_of(_log(spark, root), as_of))


def rule_disagreement(spark, root, as_of=SNAPSHOT_DATE):
    """Pairs whose three membership rules disagree on a date."""
    return mem.rule_disagreement(mem.events_as_of(_log(spark, root), as_of))


def membership_changes(spark, root, first=EARLIER_SNAPSHOT_DATE, second=LATER_SNAPSHOT_DATE):
    """Stocks that joined or left each theme between two dates."""
    return mem.membership_changes(_log(spark, root), first, second)


def daily_pair_changes(spark, root):
    """Net change and mean similarity per pair and event day."""
    return mem.daily_pair_changes(_log(spark, root))


def running_membership(spark, root):
    """Running net count and activity per pair and event day."""
    return mem.running_membership(mem.daily_pair_changes(_log(spark, root)))


def similarity_state(spark, root):
    """Validity intervals of every pair's index weight."""
    return (mem.similarity_state(mem.daily_pair_changes(_log(spark, root)))
            .select(*mem.PAIR, "valid_from", "valid_to", "active", "weight"))


def build_maps(spark, root, record_date=SNAPSHOT_DATE, run_time=RUN_TIME):
    """Both maps for one date, appended to two fresh snapshot tables and read back."""
    base = fresh_dir(spark, "snapshots")
    sinks.write_snapshots(maps.build_maps(_log(spark, root, checkpointed=True), record_date, run_time),
                          f"{base}/theme_stocks", f"{base}/stock_themes")
    return sinks.read_snapshots(spark, f"{base}/theme_stocks", f"{base}/stock_themes")


def snapshot_sink(spark, root, first=EARLIER_SNAPSHOT_DATE, second=LATER_SNAPSHOT_DATE, run_time=RUN_TIME):
    """Write two dates, then rerun the first: only that date's rows are replaced."""
    base = fresh_dir(spark, "snapshots")
    theme_path, stock_path = f"{base}/theme_stocks", f"{base}/stock_themes"
    log = _log(spark, root, checkpointed=True)
    for day in (first, second, first):
        sinks.write_snapshots(maps.build_maps(log, day, run_time), theme_path, stock_path,
                              mode=sinks.REPLACE_DATES)
    return sinks.read_snapshots(spark, theme_path, stock_path)


def monthly_maps(spark, root, start=MONTHLY_START, end=MONTHLY_END):
    """Both maps at every month end of a range."""
    return maps.monthly_maps(_log(spark, root, checkpointed=True), start, end)


def month_ends(spark, root):
    """Month ends spanning each theme's dated events."""
    return maps.theme_month_ends(_log(spark, root))


# Index --------------------------------------------------------------------

def returns_scan(spark, root, start=None, end=None):
    """Daily stock returns within a range, three columns."""
    return tables.returns_scan(_returns(spark, root), start, end)


def daily_returns(spark, root, start=None, end=None):
    """One mean return per stock and day."""
    return ix.daily_returns(_returns(spark, root), start, end)


def trading_calendar(spark, root, start=None, end=None):
    """Days with at least one usable return."""
    return ix.trading_calendar(_returns(spark, root), start, end)


def returns_quality(spark, root):
    """Stock-days whose return rows repeat, conflict or are unusable."""
    return quality.returns_quality(_returns(spark, root))


def align_to_calendar(spark, root, start=None, end=None):
    """Active pair weights on every trading day by event-day alignment."""
    return pix.aligned_weights(_index_inputs(spark, root, start, end))


def concept_weights(spark, root, start=None, end=None):
    """Each aligned pair's share of its theme's weight per day."""
    inputs = _index_inputs(spark, root, start, end)
    return ix.concept_weights(pix.aligned_weights(inputs),
                              ix.theme_totals(inputs.concepts, inputs.state, inputs.effective()))


def return_contributions(spark, root, start=None, end=None):
    """Aligned weight times the day's return per pair."""
    inputs = _index_inputs(spark, root, start, end)
    return ix.return_contributions(pix.aligned_weights(inputs), inputs.daily)


def build_price_index(spark, root, start=None, end=None):
    """Weighted daily return of every theme, event-day alignment."""
    return pix.build_price_index(_index_inputs(spark, root, start, end), ix.EVENT_DAY)


def concept_return(spark, root, start=None, end=None):
    """Weighted daily return of every theme, as-of alignment."""
    return pix.build_price_index(_index_inputs(spark, root, start, end), ix.ASOF)


def alignment_gap(spark, root, start=None, end=None):
    """Theme-days where the two alignments give different returns."""
    return pix.alignment_gap(_index_inputs(spark, root, start, end))


def eligible_concepts(spark, root, start=None, end=None, threshold=ELIGIBLE_THRESHOLD):
    """Theme-days with more than ``threshold`` active members."""
    inputs = _index_inputs(spark, root, start, end)
    return ix.eligible_concepts(inputs.concepts, inputs.state, inputs.calendar, inputs.events_on, threshold)


def eligible_price_index(spark, root, start=None, end=None, threshold=ELIGIBLE_THRESHOLD):
    """Index rows on theme-days with more than ``threshold`` active members."""
    return pix.eligible_price_index(_index_inputs(spark, root, start, end), threshold)


def index_level(spark, root, start=None, end=None, base=100.0):
    """Compounded price level of every theme."""
    return ix.index_level(build_price_index(spark, root, start, end), base)


def index_slice(spark, root, start=None, end=None, concept=None, since=SLICE_FROM):
    """One theme's series from a date on; by default the first theme in code-point order."""
    inputs = _index_inputs(spark, root, start, end)
    index = pix.build_price_index(inputs, ix.EVENT_DAY)
    name = concept if concept is not None else inputs.concepts.select(F.min("concept")).scalar()
    return pix.index_slice(index, name, since)


def wide_matrix_job(spark, root, start=None, end=None):
    """The index as a day-by-theme matrix."""
    return pix.price_index_wide(build_price_index(spark, root, start, end))


def price_index_wide_store(spark, root, start=None, end=None):
    """Store the wide index table and return it as stored."""
    path = fresh_dir(spark, "price_index_wide")
    pix.store_price_index_wide(build_price_index(spark, root, start, end), path)
    return exact_names(spark).read.parquet(path)


def index_table_scan(spark, root, start=None, end=None):
    """Store the wide index, then read it back as long rows."""
    path = fresh_dir(spark, "price_index_wide")
    pix.store_price_index_wide(build_price_index(spark, root, start, end), path)
    return pix.read_price_index_wide(spark, path)


# Themes and stocks ----------------------------------------------------------

def theme_overlap(spark, root, as_of=SNAPSHOT_DATE):
    """Pairs of themes that hold the same stocks on a date, with their Jaccard similarity."""
    return mem.theme_overlap(members_except(spark, root, as_of))


def theme_lineage(spark, root, start=MONTHLY_START, end=MONTHLY_END):
    """Each theme at every month end, linked to the theme of the month before that it continues."""
    return _lineage(_log(spark, root, checkpointed=True), start, end)


def stock_theme_factor(spark, root, start=None, end=None):
    """Each stock's weighted theme return and number of themes that break out, per trading day."""
    inputs = _index_inputs(spark, root, start, end)
    return factors.stock_theme_factor(inputs.state, inputs.effective(), pix.build_price_index(inputs),
                                      hot_index_all(spark, root, start, end).filter(F.col("signal") == 1), inputs.daily)


def theme_factor_test(spark, root, start=None, end=None):
    """Whether stocks with a high theme return today earn more over the next trading days."""
    returns = _returns(spark, root)
    return factors.theme_factor_test(stored(stock_theme_factor(spark, root, start, end), "stock-theme-factor"),
                                     ix.daily_returns(returns, start, end), ix.trading_calendar(returns, start, end))


def theme_factor_returns(spark, root, start=None, end=None):
    """Each theme's own daily return, with the market and all other themes held fixed."""
    inputs = _index_inputs(spark, root, start, end)
    return factors.theme_factor_returns(inputs.state, inputs.daily, inputs.effective())


def signal_backtest(spark, root, start=None, end=None):
    """Each theme's mean return over 1, 5 and 20 trading days after its breakouts, and after any day with heat."""
    inputs = _index_inputs(spark, root, start, end)
    heat = stored(hot_index_all(spark, root, start, end), "heat")
    return factors.signal_backtest(heat, stored(pix.build_price_index(inputs), "theme-returns"), inputs.calendar)


def return_attribution(spark, root, start=None, end=None):
    """How many percentage points each stock added to its theme's compounded return."""
    inputs = _index_inputs(spark, root, start, end)
    totals = ix.theme_totals(inputs.concepts, inputs.state, inputs.effective())
    return factors.return_attribution(inputs.state, inputs.effective(), totals,
                                      stored(pix.build_price_index(inputs), "theme-returns"), inputs.daily)


# Heat ---------------------------------------------------------------------

def clean_heat(spark, root):
    """Typed daily heat per theme id."""
    return hot.clean_heat_of(_responses(spark, root))


def heat_range(spark, root, token=HEAT_TOKEN, anchor=HEAT_ANCHOR):
    """Clean heat selected by a vendor range token."""
    return ht.heat_range(hot.clean_heat_of(_responses(spark, root)), token, anchor)


def forward_fill(spark, root):
    """Clean heat with the vendor index filled forward per theme."""
    heat = ht.clean_heat(vendor.heat_scan(_responses(spark, root)))
    return heat.select("concept_id", "tradedate", ht.forward_fill(heat).alias("concept_index_filled"), "hot_index")


def bollinger_band(spark, root, start=None, end=None, lbd=ht.LAMBDA):
    """Rolling mean, deviation and upper band of each theme's heat."""
    heat = ht.clean_heat(vendor.heat_scan(_responses(spark, root)))
    heat = heat.filter(in_range("tradedate", start, end))
    return ht.bollinger_band(heat, lbd=lbd).select("concept_id", "tradedate", "hot_index", "mean", "std", "upper")


def shift_signal(spark, root, start=None, end=None):
    """Breakout flag of every heat row."""
    heat = ht.clean_heat(vendor.heat_scan(_responses(spark, root)))
    heat = heat.filter(in_range("tradedate", start, end))
    return ht.shift_signal(ht.bollinger_band(heat)).select("concept_id", "tradedate", "signal")


def heat_level_shifts(spark, root, start=None, end=None):
    """The stretches of time in which each theme's heat kept one level."""
    heat = ht.clean_heat(vendor.heat_scan(_responses(spark, root)))
    return level_shifts(heat.filter(in_range("tradedate", start, end)))


def build_hot_index(spark, root, start=None, end=None, names=None):
    """Heat job for the given theme names, or for every flat-catalogue name."""
    names = cat.names_frame(spark, _flat_catalog(spark, root).select("name") if names is None else names)
    return hot.build_hot_index(_responses(spark, root), names, start, end)


def hot_index_all(spark, root, start=None, end=None):
    """Heat job for every catalogue theme with heat."""
    return hot.hot_index_all(_responses(spark, root), start, end)


def stacked_hot_indices(spark, root):
    """Heat job for the flat catalogue's names and for the catalogue responses' names, stacked."""
    return union_batches([build_hot_index(spark, root), hot_index_all(spark, root)])


def signal_points(spark, root, start=None, end=None, names=None):
    """Breakout days of the given theme names, or of every flat-catalogue name, with their index values."""
    return ht.signal_points(build_hot_index(spark, root, start, end, names))


def signal_news(spark, root, start=None, end=None):
    """News published on each theme's breakout days."""
    signals = stored(hot.breakout_signals(_responses(spark, root), start, end), "breakouts")
    return nw.signal_news(signals, _news(spark, root))


# News ---------------------------------------------------------------------

def news_scan(spark, root, concept_id=None):
    """News rows as stored."""
    return tables.news_scan(_news(spark, root), concept_id)


def news_stock_mentions(spark, root):
    """The stocks that each news item names in its title or content."""
    return nw.stock_mentions(news_dedup(spark, root), nw.stock_names(_log(spark, root)))


def news_dedup(spark, root):
    """One row per news item and theme, earliest landed copy."""
    return nw.news_dedup(_news(spark, root))


# Streams ------------------------------------------------------------------
# Each keeps its tables and checkpoint under ``location``; a later run with the
# same location goes on where the last one stopped.

def status_log_stream(spark, root, run_time=RUN_TIME, location=None):
    """Fold landed responses, read as a stream, into an incrementally kept log; return the log."""
    base = location or fresh_dir(spark, "status_log_stream")
    log = IncrementalStatusLog(spark, f"{base}/table", f"{base}/state", run_time)
    source = runner.table_stream(spark, tables.table_path(root, "vendor_responses"), schemas.RESPONSES)
    sj.stream_status_log(source, log, f"{base}/checkpoint")
    return log.read()


def hot_index_stream(spark, root, location=None):
    """Keep the heat job of every catalogue theme current from streamed responses."""
    base = location or fresh_dir(spark, "hot_index_stream")
    upkeep = sj.IncrementalHotIndex(spark, f"{base}/table", f"{base}/state")
    source = runner.table_stream(spark, tables.table_path(root, "vendor_responses"), schemas.RESPONSES)
    runner.run_until_caught_up(source, upkeep.apply, f"{base}/checkpoint")
    return upkeep.read()


def price_index_stream(spark, root, run_time=RUN_TIME, location=None):
    """Keep every theme's weighted return current from streamed daily returns.

    The membership events are those of the first run in ``location``.
    """
    base = location or fresh_dir(spark, "price_index_stream")
    events = sj.price_index_events(_log(spark, root, run_time), f"{base}/state")
    upkeep = sj.IncrementalPriceIndex(spark, events, f"{base}/table", f"{base}/state")
    source = runner.table_stream(spark, tables.table_path(root, "stock_returns"), schemas.RETURNS)
    runner.run_until_caught_up(source, upkeep.apply, f"{base}/checkpoint")
    return upkeep.read()


def news_stream_dedup(spark, root, location=None):
    """Land news from a stream, keeping the first-arriving copy of each item and theme."""
    base = location or fresh_dir(spark, "news_stream")
    upkeep = sj.NewsDedupStream(spark, f"{base}/table")
    source = runner.table_stream(spark, tables.table_path(root, "concept_news"), schemas.NEWS)
    runner.run_until_caught_up(source, upkeep.apply, f"{base}/checkpoint")
    return upkeep.read()


# Added reports ------------------------------------------------------------

def theme_turnover(spark, root):
    """Stocks joining and leaving each theme per month, by the set-difference rule."""
    return mem.theme_turnover(_log(spark, root))


def news_attention(spark, root):
    """Distinct news items per theme id and publication day."""
    return nw.news_attention(_news(spark, root))
