"""Versioned upsert of a delta into the observation history.

The history keeps every version of a reading.  A reading is identified by its
key (``City_Id``, ``Source_Date_Time``); a later poll that reports the same
reading with other tracked values is a *correction*: the live row is expired
(flag 1, ``Update_Timestamp`` set to the run time) and the new values are added
as a new live row.  Nothing is ever deleted.

Two modes are offered:

``current`` (the default)
    Compares a delta row with the *live* rows of its key as whole tuples, NULL
    equal to NULL, after collapsing repeated delta rows.  Merging the same delta
    twice changes nothing.

``pairwise``
    The original semantics: every history row (live or expired) is compared with
    every delta row of the same key, with SQL three-valued logic.  A pair with a
    NULL and no real difference emits nothing, and repeated rows multiply.  Kept
    for replaying old runs exactly.

Scale notes.  The history is the large side and a delta touches few of its
keys, so the history is first split against the delta's distinct keys: rows of
untouched keys (and expired or NULL-key rows) pass through without any shuffle
when the key set is small enough to broadcast, which is checked by counting it.
Only the touched rows meet the delta, in outer and anti joins on key and
tracked values; tracked values travel as one struct, whose equality is NULL-safe
field by field, so the joins are plain equi-joins that adaptive execution can
split when a key is skewed.  Repeated rows are collapsed by aggregation with
map-side combining before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.joins import join_small
from isobar.schemas import AUDIT_COLUMNS, KEY_COLUMNS, OBSERVATION_COLUMNS, TRACKED_COLUMNS
from isobar.storage import work_root

ACTION = "action"
# Merge actions, in the order reports list them.
ACTIONS: tuple[str, ...] = ("retained", "inserted", "unchanged", "expired", "new_version")

FLAG = "Record_Delete_Flag"
UPDATED = "Update_Timestamp"
CREATED = "Create_Timestamp"


def as_timestamp(value) -> Column:
    """A run time given as a Column, a timezone-aware datetime or ISO text with an offset."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            raise ValueError("run times must be timezone-aware")
        value = value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "Z"
    return F.lit(str(value)).cast("timestamp")


def key_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def all_equal(left: dict, right: dict, columns=TRACKED_COLUMNS, null_safe: bool = True) -> Column:
    """True when every column of ``left`` equals its counterpart in ``right``.

    ``left`` and ``right`` map a column name to a Column.  With ``null_safe`` a
    NULL equals a NULL; otherwise this is the SQL AND of ``=`` comparisons, which
    is NULL when no pair differs but some side is NULL.
    """
    parts = [left[c].eqNullSafe(right[c]) if null_safe else (left[c] == right[c]) for c in columns]
    return reduce(lambda a, b: a & b, parts)


def any_changed(left: dict, right: dict, columns=TRACKED_COLUMNS, null_safe: bool = True) -> Column:
    """True when some column differs.

    With ``null_safe`` this is the negation of the null-safe :func:`all_equal`.
    Otherwise it is the SQL OR of ``<>`` comparisons: true when some column holds
    two different non-NULL values, else NULL if a side is NULL, else false; with
    NULLs a pair can be neither equal nor changed.
    """
    if null_safe:
        return ~all_equal(left, right, columns, True)
    parts = [left[c] != right[c] for c in columns]
    return reduce(lambda a, b: a | b, parts)


def _tracked_struct(tracked) -> Column:
    return F.struct(*[F.col(c) for c in tracked])


def _unpack(columns, struct_sources: dict) -> list[Column]:
    """Select ``columns`` where some are read from struct fields (name -> struct column name)."""
    return [F.col(f"{struct_sources[c]}.{c}").alias(c) if c in struct_sources else F.col(c) for c in columns]


def _collapse_delta(delta: DataFrame, keys, tracked, extra_group=()) -> DataFrame:
    """One row per key and tracked values (and ``extra_group``), keeping the earliest creation.

    The audit columns of the kept row travel as the struct ``_a``.  Ties on the
    creation time go to the earlier expiry time, then the lower flag; NULLs sort
    last.  ``min_by`` is a partial aggregate, so repeated rows are combined
    before the shuffle.
    """
    audit = F.struct(*[F.col(c) for c in AUDIT_COLUMNS])
    order = F.struct(*[e for c in AUDIT_COLUMNS for e in (F.col(c).isNull(), F.col(c))])
    return delta.groupBy(*keys, _tracked_struct(tracked).alias("_t"), *extra_group).agg(
        F.min_by(audit, order).alias("_a")
    )


def merge_actions(
    history: DataFrame,
    delta: DataFrame,
    run_ts,
    keys=KEY_COLUMNS,
    tracked=TRACKED_COLUMNS,
    columns=OBSERVATION_COLUMNS,
    max_broadcast_keys: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """The merged history in ``current`` mode, each row labelled with its ``action``.

    Actions: ``retained`` (history row whose key the delta does not touch, or an
    expired or NULL-key row), ``inserted`` (delta row under a key with no live
    row, or with a NULL key part), ``unchanged`` (live row confirmed by an equal
    delta row), ``expired`` (live row replaced by a correction, stamped with
    ``run_ts``) and ``new_version`` (delta row correcting a live reading).  The
    five sets are disjoint and together are the merged history.

    With ``materialize`` (the default) the collapsed delta and the touched live
    rows, both the size of the delta rather than of the history, are
    checkpointed to the session's checkpoint folder: the history is then read
    exactly twice (untouched rows, touched rows) however many branches use them.
    """
    ts = as_timestamp(run_ts)
    key_ok = key_present(keys)
    tracked = list(tracked)
    h = history.select(*columns)
    d = delta.select(*columns)
    live = (F.col(FLAG) == 0) & key_ok

    # Delta rows with a NULL key part cannot match anything and are added as they are.
    d_null = d.where(~key_ok).withColumn(ACTION, F.lit("inserted"))

    # Other delta rows: one per key and tracked values, earliest creation kept.
    dt = _collapse_delta(d.where(key_ok), keys, tracked).withColumn("_d", F.lit(True))
    if materialize:
        work_root(dt.sparkSession)
        dt = dt.checkpoint(eager=True)
    dkeys = dt.select(*keys).distinct().withColumn("_touched", F.lit(True))

    marked = join_small(h, dkeys, list(keys), "left", max_broadcast_keys)
    retained = marked.where(~live | F.col("_touched").isNull()).select(*columns).withColumn(ACTION, F.lit("retained"))

    touched = marked.where(live & F.col("_touched")).select(
        *columns, _tracked_struct(tracked).alias("_t"), F.lit(True).alias("_h")
    )
    if materialize:
        touched = touched.checkpoint(eager=True)
    # Outer and anti joins rather than one full outer join: adaptive execution
    # can split a skewed partition of these, not of a full outer join.
    h_rows = touched.join(dt.select(*keys, "_t", "_d"), [*keys, "_t"], "left").select(
        *[c for c in columns if c not in (FLAG, UPDATED)],
        F.when(F.col("_d"), F.col(UPDATED)).otherwise(ts).alias(UPDATED),
        F.when(F.col("_d"), F.col(FLAG)).otherwise(F.lit(1)).cast("int").alias(FLAG),
        F.when(F.col("_d"), F.lit("unchanged")).otherwise(F.lit("expired")).alias(ACTION),
    ).select(*columns, ACTION)

    live_keys = touched.select(*keys).distinct().withColumn("_kh", F.lit(True))
    d_only = dt.join(touched.select(*keys, "_t"), [*keys, "_t"], "left_anti").select(*keys, "_t", "_a")
    d_rows = d_only.join(live_keys, list(keys), "left").select(
        *_unpack(columns, {**{c: "_t" for c in tracked}, **{c: "_a" for c in AUDIT_COLUMNS}}),
        F.when(F.col("_kh"), F.lit("new_version")).otherwise(F.lit("inserted")).alias(ACTION),
    )
    return retained.unionByName(h_rows).unionByName(d_rows).unionByName(d_null)


def merge_history(
    history: DataFrame,
    delta: DataFrame,
    run_ts,
    mode: str = "current",
    keys=KEY_COLUMNS,
    tracked=TRACKED_COLUMNS,
    columns=OBSERVATION_COLUMNS,
    max_broadcast_keys: int | None = None,
) -> DataFrame:
    """Merge ``delta`` into ``history`` and return the new history (same columns)."""
    if mode == "current":
        return merge_actions(history, delta, run_ts, keys, tracked, columns, max_broadcast_keys).select(*columns)
    if mode == "pairwise":
        return merge_pairwise(history, delta, run_ts, keys, tracked, columns)
    raise ValueError(f"unknown merge mode: {mode!r}")


def change_feed(actions: DataFrame, action: str) -> DataFrame:
    """The rows of one merge action, without the label."""
    if action not in ACTIONS:
        raise ValueError(f"unknown merge action: {action!r}")
    return actions.where(F.col(ACTION) == action).drop(ACTION)


def merge_stats(actions: DataFrame) -> DataFrame:
    """Row count per merge action, all five listed (0 when empty)."""
    spark = actions.sparkSession
    labels = spark.createDataFrame([(a, i) for i, a in enumerate(ACTIONS)], "action string, _order int")
    counts = actions.groupBy(ACTION).agg(F.count(F.lit(1)).alias("row_count"))
    return (
        labels.join(F.broadcast(counts), ACTION, "left")
        .select(ACTION, F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def merge_pairwise(
    history: DataFrame,
    delta: DataFrame,
    run_ts,
    keys=KEY_COLUMNS,
    tracked=TRACKED_COLUMNS,
    columns=OBSERVATION_COLUMNS,
    max_broadcast_keys: int | None = None,
) -> DataFrame:
    """Merge with the original pairwise semantics.

    A pair is a history row (any flag) and a delta row with the same non-NULL
    key.  Unpaired rows and NULL-key rows of both sides are kept once.  Per pair:
    all tracked values non-NULL and equal gives the history row; a real
    difference gives the history row expired at ``run_ts`` plus the delta row;
    otherwise nothing.  The output of a key with m history and n delta rows
    grows with m times n by definition; identical rows are first counted rather
    than paired, so repeats cost one comparison, not m times n.  History rows
    of keys the delta does not hold pass through without a shuffle, as in the
    ``current`` mode.
    """
    ts = as_timestamp(run_ts)
    key_ok = key_present(keys)
    d = delta.select(*columns)
    dkeys = d.where(key_ok).select(*keys).distinct().withColumn("_touched", F.lit(True))
    marked = join_small(history.select(*columns), dkeys, list(keys), "left", max_broadcast_keys)
    untouched = marked.where(F.col("_touched").isNull()).select(*columns)
    h = marked.where(F.col("_touched")).select(*columns)

    def grouped(df: DataFrame, tag: str) -> DataFrame:
        return df.where(key_ok).groupBy(*columns).agg(F.count(F.lit(1)).alias(f"_n{tag}")).select(
            *keys, F.struct(*[F.col(c) for c in columns]).alias(f"_{tag}"), f"_n{tag}"
        )

    hg, dg = grouped(h, "h"), grouped(d, "d")
    # Pairs and unpaired history rows by a left join, unpaired delta rows by an anti
    # join: adaptive execution can split a skewed partition of these, not of a full
    # outer join.
    no_h = [F.lit(None).cast(hg.schema["_h"].dataType).alias("_h"), F.lit(None).cast("long").alias("_nh")]
    d_only = dg.join(hg.select(*keys), list(keys), "left_anti").select(*keys, *no_h, "_d", "_nd")
    pairs = hg.join(dg, list(keys), "left").unionByName(d_only)
    hv = {c: F.col(f"_h.{c}") for c in columns}
    dv = {c: F.col(f"_d.{c}") for c in columns}
    equal = all_equal(hv, dv, tracked, null_safe=False)
    changed = any_changed(hv, dv, tracked, null_safe=False)
    expired = F.col("_h").withField(FLAG, F.lit(1).cast("int")).withField(UPDATED, ts)
    both = F.col("_h").isNotNull() & F.col("_d").isNotNull()
    out = (
        F.when(both & F.coalesce(equal, F.lit(False)), F.array(F.col("_h")))
        .when(both & F.coalesce(changed, F.lit(False)), F.array(expired, F.col("_d")))
        .when(both, F.filter(F.array(F.col("_h")), lambda _: F.lit(False)))
        .when(F.col("_h").isNotNull(), F.array(F.col("_h")))
        .otherwise(F.array(F.col("_d")))
    )
    # Copies: history count times delta count for a pair, else the one side's
    # count.  Two generators, one per side, so no single array holds the product.
    h_times = F.when(F.col("_h").isNotNull(), F.col("_nh")).otherwise(F.lit(1))
    d_times = F.when(F.col("_d").isNotNull(), F.col("_nd")).otherwise(F.lit(1))
    expanded = (
        pairs.select(F.explode(out).alias("_r"), h_times.alias("_ht"), d_times.alias("_dt"))
        .select("_r", "_dt", F.explode(F.array_repeat(F.lit(0), F.col("_ht").cast("int"))).alias("_hc"))
        .select("_r", F.explode(F.array_repeat(F.lit(0), F.col("_dt").cast("int"))).alias("_dc"))
    )
    paired = expanded.select(*[F.col(f"_r.{c}").alias(c) for c in columns])
    return paired.unionByName(untouched).unionByName(d.where(~key_ok))


@dataclass(frozen=True)
class SequenceMerge:
    """Result of :func:`fold_deltas`: the final history, and rows added per delta, in all and by merge action."""

    history: DataFrame
    added: DataFrame
    growth: DataFrame


def fold_deltas(
    history: DataFrame,
    deltas: DataFrame,
    order: str,
    run_ts: str,
    keys=KEY_COLUMNS,
    tracked=TRACKED_COLUMNS,
    columns=OBSERVATION_COLUMNS,
    max_broadcast_keys: int | None = None,
    materialize: bool = False,
) -> SequenceMerge:
    """Merge many deltas one after another (``current`` mode), in one job.

    ``deltas`` holds the rows of every delta, with ``order`` (a sortable column
    that names the delta: a run time, a run id, a landing position) and
    ``run_ts`` (the run time to stamp on rows that delta expires).  The result
    equals merging the deltas one at a time in ``order``, whatever their number,
    without a loop on the driver:

    after a delta touches a key, the live rows of that key hold exactly that
    delta's distinct tuples (those it adds live).  So, per key and tuple,
    consecutive deltas of the key that contain the tuple form an *island*: the
    tuple's row is created at the island's first delta (unless a live history
    row already holds it when the first delta of the key arrives) and expires
    at the next delta of the key after the island's last one, if there is such
    a delta.  A delta row that carries a flag other than 0 is added as it is and
    is not live, so the island's next delta adds the tuple again.

    The windows run over distinct (key, tuple, delta) rows, so repeated rows of a
    key never add to a window partition.  With ``materialize`` the ranked
    deltas and the islands, each read by several branches, are checkpointed once
    to the session's checkpoint folder (reliable storage, so a lost executor
    does not lose them), which also keeps the final plan short.

    ``added`` has one row per delta with rows: ``order``, ``delta_rows`` and
    ``rows_added`` (a merge never removes rows, so the history grows by these).
    ``growth`` splits these by action: ``order``, ``inserted`` and ``new_versions``.
    """
    key_ok = key_present(keys)
    tracked = list(tracked)
    keys = list(keys)
    d = deltas.select(*columns, F.col(order).alias("_seq"), F.col(run_ts).alias("_ts"))
    h = history.select(*columns)
    live = (F.col(FLAG) == 0) & key_ok

    d_null = d.where(~key_ok)
    dt = _collapse_delta(d.where(key_ok), keys, tracked, extra_group=("_seq", "_ts"))
    # The delta's place among those of its key, and the time of the key's next delta.
    by_key = Window.partitionBy(*keys)
    ranked = dt.withColumn("_rank", F.dense_rank().over(by_key.orderBy("_seq")))
    ranked = ranked.withColumn("_next_ts", F.min("_ts").over(by_key.orderBy("_rank").rangeBetween(1, 1)))
    by_tuple = Window.partitionBy(*keys, "_t").orderBy("_rank")
    ranked = ranked.withColumn("_island", F.col("_rank") - F.row_number().over(by_tuple))
    if materialize:
        work_root(ranked.sparkSession)
        ranked = ranked.checkpoint(eager=True)
    # Per island: where it starts, when it ends (the next delta of the key after
    # it), and the first delta in it whose row is added live (flag 0).  Rows a
    # delta adds with another flag are kept as they are and are not live, so
    # the next delta holding the tuple adds it again.
    islands = ranked.groupBy(*keys, "_t", "_island").agg(
        F.min("_rank").alias("_start_rank"),
        F.max(F.struct("_rank", "_next_ts")).alias("_end"),
        F.min(F.when(F.col(f"_a.{FLAG}") == 0, F.col("_rank"))).alias("_live_rank"),
    ).select(*keys, "_t", "_island", "_start_rank", "_live_rank", F.col("_end._next_ts").alias("_expire_ts"))
    first_runs = ranked.where(F.col("_rank") == 1).groupBy(*keys).agg(F.min("_ts").alias("_first_ts"))
    if materialize:
        islands = islands.checkpoint(eager=True)

    marked = join_small(h, first_runs, keys, "left", max_broadcast_keys)
    untouched = marked.where(~live | F.col("_first_ts").isNull()).select(*columns)

    touched = marked.where(live & F.col("_first_ts").isNotNull()).select(
        *columns, "_first_ts", _tracked_struct(tracked).alias("_t"), F.lit(True).alias("_h")
    )
    opening = islands.where(F.col("_start_rank") == 1).select(*keys, "_t", "_island", "_expire_ts", F.lit(True).alias("_i"))

    # History rows of touched keys: kept while their tuple stays in consecutive
    # deltas from the first one, expired when it leaves, at once if never there.
    expiry = F.when(F.col("_i"), F.col("_expire_ts")).otherwise(F.col("_first_ts"))
    h_rows = touched.join(opening.drop("_island"), [*keys, "_t"], "left").select(
        *[c for c in columns if c not in (FLAG, UPDATED)],
        F.when(expiry.isNull(), F.col(UPDATED)).otherwise(expiry).alias(UPDATED),
        F.when(expiry.isNull(), F.col(FLAG)).otherwise(F.lit(1)).cast("int").alias(FLAG),
    ).select(*columns)

    # Islands that continue a live history row add nothing.  In the others, each
    # delta up to and including the first live one adds its row; the live one
    # expires when the island ends.
    inherited = opening.join(touched.select(*keys, "_t"), [*keys, "_t"], "left_semi").select(
        *keys, "_t", "_island", F.lit(True).alias("_inherited")
    )
    adding = islands.join(inherited, [*keys, "_t", "_island"], "left").where(F.col("_inherited").isNull())
    created = ranked.join(adding.drop("_inherited"), [*keys, "_t", "_island"], "inner").where(
        F.col("_live_rank").isNull() | (F.col("_rank") <= F.col("_live_rank"))
    )
    expires = (F.col("_rank") == F.col("_live_rank")) & F.col("_expire_ts").isNotNull()
    sources = {**{c: "_t" for c in tracked}, **{c: "_a" for c in AUDIT_COLUMNS}}
    new_rows = created.select(
        *[F.col(f"{sources[c]}.{c}").alias(c) if c in sources else F.col(c) for c in columns if c not in (FLAG, UPDATED)],
        F.when(expires, F.col("_expire_ts")).otherwise(F.col(f"_a.{UPDATED}")).alias(UPDATED),
        F.when(expires, F.lit(1)).otherwise(F.col(f"_a.{FLAG}")).cast("int").alias(FLAG),
    ).select(*columns)
    merged = untouched.unionByName(h_rows).unionByName(new_rows).unionByName(d_null.select(*columns))

    totals = d.groupBy("_seq").agg(
        F.count(F.lit(1)).alias("delta_rows"), F.count(F.when(~key_ok, 1)).alias("_null_rows")
    )
    opened = created.groupBy("_seq").agg(F.count(F.lit(1)).alias("_opened"))
    added = totals.join(opened, "_seq", "left").select(
        F.col("_seq").alias(order),
        "delta_rows",
        (F.col("_null_rows") + F.coalesce(F.col("_opened"), F.lit(0))).alias("rows_added"),
    )

    # A delta corrects a key if the one before it, or the history, left a live row there.
    held = ranked.join(islands.join(inherited, [*keys, "_t", "_island"], "left"), [*keys, "_t", "_island"])
    left_live = held.where(F.col("_inherited") | (F.col("_live_rank") <= F.col("_rank"))).select(*keys, (F.col("_rank") + 1).alias("_rank"))
    live_before = left_live.unionByName(touched.select(*keys, F.lit(1).alias("_rank"))).distinct()
    corrected = created.join(live_before.withColumn("_live", F.lit(True)), [*keys, "_rank"], "left").groupBy("_seq")
    corrected = corrected.agg(F.count("_live").alias("_new"), F.count(F.when(F.col("_live").isNull(), 1)).alias("_first"))
    growth = totals.join(corrected, "_seq", "left").select(
        F.col("_seq").alias(order),
        (F.col("_null_rows") + F.coalesce("_first", F.lit(0))).alias("inserted"),
        F.coalesce("_new", F.lit(0)).cast("long").alias("new_versions"),
    )
    return SequenceMerge(history=merged, added=added, growth=growth)


def merge_sequence(
    history: DataFrame,
    deltas: DataFrame,
    order: str,
    run_ts: str,
    keys=KEY_COLUMNS,
    tracked=TRACKED_COLUMNS,
    columns=OBSERVATION_COLUMNS,
    max_broadcast_keys: int | None = None,
) -> DataFrame:
    """The history after merging many deltas one after another; see :func:`fold_deltas`."""
    return fold_deltas(history, deltas, order, run_ts, keys, tracked, columns, max_broadcast_keys).history


def rows_added_per_delta(
    history: DataFrame,
    deltas: DataFrame,
    order: str,
    keys=KEY_COLUMNS,
    tracked=TRACKED_COLUMNS,
    columns=OBSERVATION_COLUMNS,
) -> DataFrame:
    """Per delta (``order`` value): ``delta_rows`` and the rows the fold adds; see :func:`fold_deltas`."""
    return fold_deltas(history, deltas.withColumn("_rt", F.col(order)), order, "_rt", keys, tracked, columns).added


def tracked_comparison(history: DataFrame, delta_lines: DataFrame, keys=KEY_COLUMNS, tracked=TRACKED_COLUMNS) -> DataFrame:
    """Pairs of a history row and a typed delta line with the same non-NULL key.

    Columns: delta_name, line_no, the key, the history row's Create_Timestamp,
    Record_Delete_Flag, Station and Conditions, then ``equal_null_safe``,
    ``equal_strict``, ``changed_null_safe`` and ``changed_strict``.  The output
    has one row per pair by definition, so a key with m history rows and n delta
    lines yields m times n rows.
    """
    keys = list(keys)
    d = delta_lines.where(key_present(keys)).select(
        "delta_name", "line_no", *keys, *[F.col(c).alias(f"d_{c}") for c in tracked]
    )
    # Only history rows of keys the lines hold can pair; they are picked map-side
    # when the key set is small enough to broadcast.
    h = join_small(history, d.select(*keys).distinct(), keys, "left_semi").select(
        *keys, *[F.col(c).alias(f"h_{c}") for c in tracked], *[F.col(c).alias(f"h_{c}") for c in AUDIT_COLUMNS]
    )
    pairs = d.join(h, keys, "inner")
    hv = {c: F.col(f"h_{c}") for c in tracked}
    dv = {c: F.col(f"d_{c}") for c in tracked}
    return pairs.select(
        "delta_name",
        "line_no",
        *keys,
        F.col("h_Create_Timestamp"),
        F.col("h_Record_Delete_Flag"),
        F.col("h_Station"),
        F.col("h_Conditions"),
        all_equal(hv, dv, tracked, True).alias("equal_null_safe"),
        all_equal(hv, dv, tracked, False).alias("equal_strict"),
        any_changed(hv, dv, tracked, True).alias("changed_null_safe"),
        any_changed(hv, dv, tracked, False).alias("changed_strict"),
    )
