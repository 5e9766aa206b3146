"""Type-2 history of the staged price table.

Two entry points share one rule set:

* ``snapshot_step`` applies one snapshot of a source table to an existing
  history, as a nightly job does after its data tests pass.
* ``history_from_runs`` rebuilds the whole history from the landed delivery log
  in one pass: the table after each run is the newest clean delivery per key
  among all runs so far, so it is a running maximum over the run order, and a
  key only changes in runs that delivered it.  One shuffle on (symbol, date)
  replaces a replay loop over thousands of runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .upsert import DELIVERY_ORDER, KEY, to_price, to_volume, typed_measures

# Columns whose change opens a new version (adjusted close alone never does).
CHECK_COLUMNS = ("open", "high", "low", "close", "volume")
HISTORY_COLUMNS = ("symbol_date_key", "symbol", "date", "open", "high", "low", "close", "volume",
                   "valid_from", "valid_to")


def symbol_date_key(symbol: Column | str = "symbol", date: Column | str = "date") -> Column:
    """``AAA-2024-01-02``: symbol as stored, a hyphen, the zero-padded ISO date."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    d = F.col(date) if isinstance(date, str) else date
    return F.concat(s, F.lit("-"), F.date_format(d, "yyyy-MM-dd"))


def _differs(a: str, b: str, columns) -> Column:
    """True when any column differs, NULL equal to NULL."""
    return reduce(lambda x, y: x | y,
                  [~F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}")) for c in columns])


def snapshot_step(history: DataFrame | None, source: DataFrame, snapshot_ts: Column,
                  check_cols=CHECK_COLUMNS) -> DataFrame:
    """Apply one snapshot of ``source`` (one row per symbol and date) at ``snapshot_ts``.

    A new key opens a version; a changed key closes its open version at
    ``snapshot_ts`` and opens a new one; unchanged and vanished keys stay as
    they are.  Applying the same snapshot twice adds nothing.
    """
    src = source.select(symbol_date_key().alias("symbol_date_key"), "symbol", "date",
                        *check_cols)
    if history is None:
        return src.select(*HISTORY_COLUMNS[:-2], snapshot_ts.alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias("o_" + c) for c in HISTORY_COLUMNS])
    s = src.select(*[F.col(c).alias("s_" + c) for c in src.columns])
    j = o.join(s, F.col("o_symbol_date_key") == F.col("s_symbol_date_key"), "full_outer")
    has_o, has_s = F.col("o_symbol_date_key").isNotNull(), F.col("s_symbol_date_key").isNotNull()
    changed = has_o & has_s & _differs("o_", "s_", check_cols)
    kept_open = j.filter(has_o & ~changed).select(
        *[F.col("o_" + c).alias(c) for c in HISTORY_COLUMNS])
    closing = j.filter(changed).select(
        *[F.col("o_" + c).alias(c) for c in HISTORY_COLUMNS[:-1]], snapshot_ts.alias("valid_to"))
    opening = j.filter(has_s & (~has_o | changed)).select(
        *[F.col("s_" + c).alias(c) for c in HISTORY_COLUMNS[:-2]],
        snapshot_ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.unionByName(kept_open).unionByName(closing).unionByName(opening)


def run_times(vendor_bars: DataFrame) -> DataFrame:
    """Each run with its snapshot time: the latest ``fetched_at`` among its rows."""
    return vendor_bars.groupBy("run_id").agg(F.max("fetched_at").alias("run_ts"))


def _stored(name: str, c: Column) -> Column:
    """A measure at the raw table's stored precision."""
    return (to_volume(c) if name == "volume" else to_price(c)).alias(name)


def _run_states(clean_with_order: DataFrame, runs: DataFrame, by: tuple) -> DataFrame:
    """Per key and snapshot point, the stored row after that point.

    ``by`` names the run-order columns that define a snapshot point.  The newest
    delivery of each key and point is reduced map-side first; the running
    maximum over the points then gives the table state, since an older delivery
    never replaces a newer one.
    """
    values = ("open", "high", "low", "close", "adj_close", "volume")
    order = [F.col(c) for c in DELIVERY_ORDER]
    per_point = (clean_with_order.join(runs, "run_id")
                 .groupBy(*KEY, *by)
                 .agg(F.max(F.struct(*order, *[F.col(c) for c in values])).alias("best"),
                      F.count(F.lit(1)).alias("rows")))
    w = (Window.partitionBy(*KEY).orderBy(*by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    state = per_point.withColumn("state", F.max("best").over(w))
    return state.select(*KEY, *by, "rows",
                        *[_stored(c, F.col("state")[c]) for c in values])


def history_from_runs(clean_with_order: DataFrame, vendor_bars: DataFrame,
                      check_cols=CHECK_COLUMNS, until: Column | None = None) -> DataFrame:
    """Type-2 history with a snapshot after every run, rebuilt from the delivery log.

    Runs are ordered by their snapshot time, then run id.  Runs sharing a
    snapshot time collapse into one snapshot (the state after the last of them).
    With ``until``, only runs whose snapshot time is at or before it are used:
    the history up to that moment is the same, and every row of such a run was
    fetched by then, so the fetch-time filter also reaches the Parquet scan.
    """
    runs = run_times(vendor_bars)
    if until is not None:
        runs = runs.filter(F.col("run_ts") <= until)
        clean_with_order = clean_with_order.filter(F.col("fetched_at") <= until)
    states = _run_states(clean_with_order, runs, ("run_ts",))
    w = Window.partitionBy(*KEY).orderBy("run_ts")
    prev = [F.lag(c).over(w).alias("p_" + c) for c in check_cols]
    first = F.lag("run_ts").over(w).isNull()
    flagged = states.select("*", *prev, first.alias("is_first"))
    changed = F.col("is_first") | _differs("", "p_", check_cols)
    versions = flagged.filter(changed).select(*KEY, *check_cols, F.col("run_ts").alias("valid_from"))
    wv = Window.partitionBy(*KEY).orderBy("valid_from")
    return versions.select(symbol_date_key().alias("symbol_date_key"), *KEY, *check_cols,
                           "valid_from", F.lead("valid_from").over(wv).alias("valid_to"))


def new_versions(clean_with_order: DataFrame, runs: DataFrame, stored: DataFrame,
                 check_cols=CHECK_COLUMNS) -> DataFrame:
    """The versions that new deliveries open: symbol, date, measures and valid_from.

    ``stored`` is the raw price table before them, with its delivery order, reduced to the keys they
    touch.  It counts as a run before all others that opens no version itself.  The rows are shuffled
    by key once, for the aggregate and all windows.
    """
    columns = [*KEY, "run_ts", *DELIVERY_ORDER, *check_cols]
    delivered = typed_measures(clean_with_order).join(runs, "run_id").select(*columns)
    states = delivered.unionByName(stored.withColumn("run_ts", F.lit(None).cast("timestamp_ntz")).select(*columns))
    points = states.repartition(*KEY).groupBy(*KEY, "run_ts").agg(F.max(F.struct(*DELIVERY_ORDER, *check_cols)).alias("best"))
    series = Window.partitionBy(*KEY).orderBy(F.col("run_ts").asc_nulls_first())
    running = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = points.withColumn("best", F.max("best").over(running)).select(*KEY, "run_ts", *(f"best.{c}" for c in check_cols))
    before = [F.lag(c).over(series).alias("p_" + c) for c in check_cols]
    flagged = states.select("*", *before, (F.row_number().over(series) == 1).alias("is_first"))
    return flagged.filter(F.col("run_ts").isNotNull() & (F.col("is_first") | _differs("", "p_", check_cols))).select(
        *KEY, *check_cols, F.col("run_ts").alias("valid_from"))


def history_of(versions: DataFrame) -> DataFrame:
    """The type-2 history of appended versions: each ends where its key's next one begins."""
    series = Window.partitionBy(*KEY).orderBy("valid_from")
    return versions.select(symbol_date_key().alias("symbol_date_key"), *KEY, *CHECK_COLUMNS, "valid_from",
                           F.lead("valid_from").over(series).alias("valid_to"))


def batch_outcomes(clean_with_order: DataFrame, vendor_bars: DataFrame, refused: Column) -> DataFrame:
    """Per run, in run order, what loading it as one guarded batch does.

    One refused row refuses its whole batch.  table_rows is the running number of keys that loaded
    batches brought first; it is added up over one row per run.
    """
    runs = run_times(vendor_bars)
    per_run = clean_with_order.groupBy("run_id").agg(F.count("*").alias("batch_rows"), F.count_if(refused).alias("refused_rows"))
    loaded = per_run.filter("refused_rows = 0").join(runs, "run_id").select("run_id", "run_ts")
    first = (clean_with_order.select("run_id", *KEY).join(loaded, "run_id")
             .groupBy(*KEY).agg(F.min(F.struct("run_ts", "run_id")).alias("first"))
             .groupBy(F.col("first.run_id").alias("run_id")).agg(F.count("*").alias("new_keys")))
    so_far = Window.orderBy("run_ts", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows, refused_rows = (F.coalesce(c, F.lit(0)) for c in ("batch_rows", "refused_rows"))
    outcome = F.when(rows == 0, "empty").when(refused_rows > 0, "refused").otherwise("loaded")
    return runs.join(per_run, "run_id", "left").join(first, "run_id", "left").select(
        "run_id", rows.alias("batch_rows"), refused_rows.alias("refused_rows"), outcome.alias("outcome"),
        F.when(outcome == "loaded", rows).otherwise(0).alias("staged_rows"),
        F.coalesce(F.sum("new_keys").over(so_far), F.lit(0)).alias("table_rows"))


def run_load_counts(clean_with_order: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Per run: clean rows staged, distinct keys, keys inserted, keys already stored and
    keys whose stored row the run changed (six measures, NULL equal to NULL)."""
    runs = run_times(vendor_bars)
    measures = ("open", "high", "low", "close", "volume", "adj_close")
    states = _run_states(clean_with_order, runs, ("run_ts", "run_id"))
    w = Window.partitionBy(*KEY).orderBy("run_ts", "run_id")
    prev = [F.lag(c).over(w).alias("p_" + c) for c in measures]
    is_first = F.lag("run_id").over(w).isNull()
    flagged = states.select("run_id", "rows", *measures, *prev, is_first.alias("is_first"))
    changed = ~F.col("is_first") & _differs("", "p_", measures)
    per_run = flagged.groupBy("run_id").agg(
        F.sum("rows").alias("staged_rows"),
        F.count(F.lit(1)).alias("batch_keys"),
        F.count_if(F.col("is_first")).alias("inserted_keys"),
        F.count_if(changed).alias("changed_keys"))
    all_runs = runs.select("run_id")
    zero = F.lit(0).cast("bigint")
    return (all_runs.join(per_run, "run_id", "left")
            .select("run_id",
                    F.coalesce("staged_rows", zero).cast("bigint").alias("staged_rows"),
                    F.coalesce("batch_keys", zero).alias("batch_keys"),
                    F.coalesce("inserted_keys", zero).alias("inserted_keys"),
                    (F.coalesce("batch_keys", zero) - F.coalesce("inserted_keys", zero))
                    .alias("existing_keys"),
                    F.coalesce("changed_keys", zero).alias("changed_keys")))


def bars_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Each stored bar as it was known at ``as_of`` (half-open validity intervals)."""
    live = (F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    return history.filter(live).select("symbol", "date", "open", "high", "low", "close", "volume",
                                       "valid_from")


def bar_revision_summary(history: DataFrame) -> DataFrame:
    """Per symbol: dates, revised dates, versions and the latest revision time."""
    per_date = history.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n"), F.max("valid_from").alias("newest"))
    return per_date.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("n") > 1).alias("revised_bars"),
        F.sum("n").cast("bigint").alias("versions"),
        F.max(F.when(F.col("n") > 1, F.col("newest"))).alias("last_revision"))
