"""Jobs over stored feature histories: online views, point-in-time reads,
timelines, serving snapshots and store audits.

A stored history is a step function: a row holds from its ``timestamp`` until
the key's next row. Histories may carry exact repeats and, rarely, different
rows for one (cpf, timestamp); those are resolved by preferring the larger
30-, then 7-, then 3-day value (NULL lowest) everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.naming import rolling_feature_name
from chronofeat.operators.asof import asof_join
from chronofeat.operators.compaction import compact_history
from chronofeat.operators.fill import zero_fill
from chronofeat.operators.latest import latest_per_key, resolve_state_ties, state_as_of
from chronofeat.operators.projection import Feature, FeatureSet, conform
from chronofeat.sinks.online import publish_online_view
from chronofeat.sources.history import PARTITION_COLUMNS, partition_range_filter

WINDOWS = (3, 7, 30)


def count_columns(feature: str) -> list[str]:
    """The 3-, 7- and 30-day count columns of a feature stem."""
    return [rolling_feature_name(feature, "count", w) for w in WINDOWS]


ORDER_COUNTS = count_columns("cpf_orders")
CHARGEBACK_COUNTS = count_columns("cpf_chargebacks")


def tie_priority(counts: list[str]) -> list[str]:
    """Tie-break order among rows sharing (cpf, timestamp): 30-, then 7-, then 3-day."""
    return list(reversed(counts))


def resolved_states(history: DataFrame, counts: list[str]) -> DataFrame:
    """One row per (cpf, timestamp) of a stored history, ties resolved."""
    return resolve_state_ties(history, ["cpf"], "timestamp", tie_priority(counts))


# ---------------------------------------------------------------- online views


def online_view(history: DataFrame, counts: list[str]) -> DataFrame:
    """Latest stored state per cpf, with that state's own timestamp."""
    return latest_per_key(
        history.select("cpf", "timestamp", *counts), ["cpf"], "timestamp", tie_priority(counts)
    )


def publish_online(history: DataFrame, counts: list[str], feature_set: str) -> DataFrame:
    """Compute the online view and register it as ``online_feature_store__<feature_set>``."""
    view = online_view(history, counts)
    name = publish_online_view(view, feature_set)
    return history.sparkSession.table(name)


def feature_state_as_of(history: DataFrame, counts: list[str], as_of: dt.datetime) -> DataFrame:
    """Each cpf's state in force at ``as_of``: its newest row with timestamp <= as_of.

    Later day partitions are not read.
    """
    return state_as_of(
        history.where(partition_range_filter(dt.date(1, 1, 1), as_of.date())).select("cpf", "timestamp", *counts),
        ["cpf"],
        "timestamp",
        F.lit(as_of).cast("timestamp"),
        tie_priority(counts),
    )


def online_upsert(old_online: DataFrame, history: DataFrame, counts: list[str]) -> DataFrame:
    """Merge the history's latest states into the online table without moving any
    cpf backwards in time: the greater timestamp wins, the new row on ties."""
    new = online_view(history, counts).withColumn("_new", F.lit(1))
    old = old_online.select("cpf", "timestamp", *counts).withColumn("_new", F.lit(0))
    best = new.unionByName(old).groupBy("cpf").agg(
        F.max(F.struct("timestamp", "_new", *counts)).alias("_b")
    )
    return best.select("cpf", "_b.timestamp", *[f"_b.{c}" for c in counts])


def online_drift(online: DataFrame, history: DataFrame, counts: list[str]) -> DataFrame:
    """Every cpf where the online store and the latest stored history disagree."""
    latest = online_view(history, counts)
    o = online.select("cpf", F.col("timestamp").alias("online_timestamp"), F.struct(*counts).alias("_ov"))
    h = latest.select(
        F.col("cpf").alias("_hcpf"), F.col("timestamp").alias("history_timestamp"), F.struct(*counts).alias("_hv")
    )
    both = o.join(h, o["cpf"] == h["_hcpf"], "full_outer")
    status = (
        F.when(F.col("history_timestamp").isNull(), "only_online")
        .when(F.col("online_timestamp").isNull(), "only_history")
        .when(F.col("online_timestamp") < F.col("history_timestamp"), "online_older")
        .when(F.col("online_timestamp") > F.col("history_timestamp"), "online_newer")
        .when(~F.col("_ov").eqNullSafe(F.col("_hv")), "values_differ")
    )
    return both.select(
        F.coalesce("cpf", "_hcpf").alias("cpf"),
        status.alias("status"),
        "online_timestamp",
        "history_timestamp",
    ).where(F.col("status").isNotNull())


# ---------------------------------------------------------------- history transforms


def compacted(history: DataFrame, counts: list[str]) -> DataFrame:
    """Change-only form of a stored history (first row and every change per cpf)."""
    return compact_history(resolved_states(history, counts), ["cpf"], "timestamp", counts).select(
        *history.columns
    )


def zero_filled(history: DataFrame, counts: list[str]) -> DataFrame:
    """NULL feature counts become 0; keys, times and partition columns untouched."""
    return history.transform(zero_fill(counts))


def range_read(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose partition columns form a date in [start, end], unchanged."""
    return history.where(partition_range_filter(start, end))


def time_ordered_head(history: DataFrame, counts: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in time order (then cpf, then the counts, NULL first),
    numbered from 1. A distributed top-k: no full sort of the table."""
    order = [
        F.asc_nulls_first("timestamp"),
        F.asc_nulls_first("cpf"),
        *[F.asc_nulls_first(c) for c in counts],
        *[F.asc_nulls_first(c) for c in PARTITION_COLUMNS],
    ]
    head = history.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *history.columns
    )


def user_orders_declaration() -> FeatureSet:
    """The declared user_orders feature set."""
    return FeatureSet(
        name="user_orders",
        entity="user",
        description="Order counts per user over rolling windows.",
        keys=[Feature("cpf", "string", "User taxpayer number, the entity key.")],
        timestamp=Feature("timestamp", "timestamp", "UTC midnight from which the state holds."),
        features=[
            Feature(c, "int", f"Orders of the user in the {w} days before timestamp.")
            for c, w in zip(ORDER_COUNTS, WINDOWS)
        ],
    )


def declared_projection(df: DataFrame, feature_set: FeatureSet | None = None) -> DataFrame:
    """Conform a computed frame to its declared feature set."""
    return conform(df, feature_set or user_orders_declaration())


# ---------------------------------------------------------------- timelines


def merged_timeline(order_history: DataFrame, chargeback_history: DataFrame) -> DataFrame:
    """Each order-count state with the chargeback state in force at its timestamp."""
    orders = resolved_states(order_history.select("cpf", "timestamp", *ORDER_COUNTS, *PARTITION_COLUMNS), ORDER_COUNTS)
    cbs = resolved_states(
        chargeback_history.select("cpf", "timestamp", *CHARGEBACK_COUNTS, *PARTITION_COLUMNS),
        CHARGEBACK_COUNTS,
    ).select("cpf", "timestamp", *CHARGEBACK_COUNTS)
    joined = asof_join(
        orders.select("cpf", "timestamp", *ORDER_COUNTS), cbs, ["cpf"], "timestamp", "timestamp", "_cb"
    )
    return joined.select(
        "cpf",
        "timestamp",
        *ORDER_COUNTS,
        F.col("_cb.timestamp").alias("chargeback_state_timestamp"),
        *[F.col(f"_cb.{c}").alias(c) for c in CHARGEBACK_COUNTS],
    )


def aligned_timeline(
    order_history: DataFrame, chargeback_history: DataFrame, state_flags: bool = False
) -> DataFrame:
    """Both feature sets' states at every (cpf, timestamp) where either changes.

    The two histories are unioned and each one's newest state is carried
    forward per cpf. A history has at most one state per cpf and day, so the
    per-cpf window is bounded by the number of days, not by event volume.
    """
    o = resolved_states(order_history.select("cpf", "timestamp", *ORDER_COUNTS, *PARTITION_COLUMNS), ORDER_COUNTS)
    c = resolved_states(
        chargeback_history.select("cpf", "timestamp", *CHARGEBACK_COUNTS, *PARTITION_COLUMNS),
        CHARGEBACK_COUNTS,
    )
    rows = _timeline_rows(o, c)
    points = rows.repartition("cpf").groupBy("cpf", "timestamp").agg(
        F.first("_o", ignorenulls=True).alias("_o"), F.first("_c", ignorenulls=True).alias("_c")
    )
    running = Window.partitionBy("cpf").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = points.select(
        "cpf",
        "timestamp",
        F.last("_o", ignorenulls=True).over(running).alias("_o"),
        F.last("_c", ignorenulls=True).over(running).alias("_c"),
    )
    return carried.select(
        "cpf",
        "timestamp",
        *[F.col(f"_o.{x}").alias(x) for x in ORDER_COUNTS],
        *[F.col(f"_c.{x}").alias(x) for x in CHARGEBACK_COUNTS],
        *(
            [
                F.col("_o").isNotNull().alias("has_order_state"),
                F.col("_c").isNotNull().alias("has_chargeback_state"),
            ]
            if state_flags
            else []
        ),
    )


def _timeline_rows(o: DataFrame, c: DataFrame) -> DataFrame:
    o_struct = F.struct(*ORDER_COUNTS)
    c_struct = F.struct(*CHARGEBACK_COUNTS)
    os = o.select("cpf", "timestamp", o_struct.alias("_o"))
    cs = c.select("cpf", "timestamp", c_struct.alias("_c"))
    o_null = F.lit(None).cast(os.schema["_o"].dataType)
    c_null = F.lit(None).cast(cs.schema["_c"].dataType)
    return os.select("cpf", "timestamp", "_o", c_null.alias("_c")).unionByName(
        cs.select("cpf", "timestamp", o_null.alias("_o"), "_c")
    )


def chargeback_ratio(aligned: DataFrame) -> DataFrame:
    """30-day chargebacks over 30-day orders on the joint timeline.

    ``aligned`` comes from ``aligned_timeline(..., state_flags=True)``. NULL
    when the order count is NULL or 0 or the stored chargeback count is NULL;
    a missing chargeback state counts as 0.
    """
    o30 = F.col(ORDER_COUNTS[2])
    c30 = F.when(F.col("has_chargeback_state"), F.col(CHARGEBACK_COUNTS[2])).otherwise(F.lit(0))
    ratio = F.when((o30 != 0) & c30.isNotNull(), c30.cast("double") / o30.cast("double"))
    return aligned.select("cpf", "timestamp", ratio.alias("chargeback_ratio_30d"))


def serving_snapshot(
    registry: DataFrame,
    order_history: DataFrame,
    chargeback_history: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """For every active registered user, both feature sets' states in force at
    ``as_of``; counts are 0 without a state, a stored NULL stays NULL."""
    users = registry.where(F.lower(F.trim("status")) == "active").select("user_id", "cpf")
    o = feature_state_as_of(order_history, ORDER_COUNTS, as_of).select(
        F.col("cpf").alias("_ocpf"), F.col("timestamp").alias("order_state_timestamp"), *ORDER_COUNTS
    )
    c = feature_state_as_of(chargeback_history, CHARGEBACK_COUNTS, as_of).select(
        F.col("cpf").alias("_ccpf"), F.col("timestamp").alias("chargeback_state_timestamp"), *CHARGEBACK_COUNTS
    )
    snap = users.join(o, users["cpf"] == o["_ocpf"], "left").join(c, users["cpf"] == c["_ccpf"], "left")

    def count(col: str, ts: str) -> Column:
        return F.when(F.col(ts).isNull(), F.lit(0)).otherwise(F.col(col)).cast("int").alias(col)

    return snap.select(
        "user_id",
        "cpf",
        "order_state_timestamp",
        *[count(x, "order_state_timestamp") for x in ORDER_COUNTS],
        "chargeback_state_timestamp",
        *[count(x, "chargeback_state_timestamp") for x in CHARGEBACK_COUNTS],
    )


# ---------------------------------------------------------------- audits


def history_quality_audit(histories: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per (table, day partition): rows, exact repeats, rows with a NULL count,
    cpfs with conflicting states at one timestamp, rows breaking 3 <= 7 <= 30,
    and rows filed under a day other than their timestamp's UTC date."""
    parts = []
    for name, (history, counts) in histories.items():
        h = history.select("cpf", "timestamp", *counts, *PARTITION_COLUMNS)
        c3, c7, c30 = (F.col(x) for x in counts)
        any_null = F.lit(False)
        for x in counts:
            any_null = any_null | F.col(x).isNull()
        disordered = ~any_null & ~((c3 <= c7) & (c7 <= c30))
        # Compared part by part: the folders may name a day that does not exist.
        mismatch = (
            (F.year("timestamp") != F.col("year"))
            | (F.month("timestamp") != F.col("month"))
            | (F.dayofmonth("timestamp") != F.col("day"))
        )
        distinct_rows = h.groupBy(*h.columns).agg(
            F.count(F.lit(1)).alias("_n")
        )
        per_state = distinct_rows.groupBy(*PARTITION_COLUMNS, "cpf", "timestamp").agg(
            F.sum("_n").alias("_rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.sum(F.when(any_null, F.col("_n")).otherwise(0)).alias("_null_rows"),
            F.sum(F.when(disordered, F.col("_n")).otherwise(0)).alias("_disordered"),
            F.sum(F.when(mismatch, F.col("_n")).otherwise(0)).alias("_mismatch"),
        )
        per_day = per_state.groupBy(*PARTITION_COLUMNS).agg(
            F.sum("_rows").alias("rows"),
            F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
            F.sum("_null_rows").alias("null_rows"),
            F.countDistinct(F.when(F.col("_distinct") > 1, F.col("cpf"))).alias("conflicting_keys"),
            F.sum("_disordered").alias("disordered_rows"),
            F.sum("_mismatch").alias("partition_mismatch"),
        )
        parts.append(
            per_day.select(
                F.lit(name).alias("table_name"),
                *[F.col(x).cast("int") for x in PARTITION_COLUMNS],
                *[
                    F.col(x).cast("long")
                    for x in [
                        "rows",
                        "repeated_rows",
                        "null_rows",
                        "conflicting_keys",
                        "disordered_rows",
                        "partition_mismatch",
                    ]
                ],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- entry points

AS_OF = dt.datetime(2024, 6, 30, 12, 0, 0)
SERVING_AS_OF = dt.datetime(2025, 1, 15, 0, 0, 0)
RANGE_READ = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def _t(spark, tables_dir, name):
    from chronofeat.sources.tables import load_table

    return load_table(spark, tables_dir, name)


def online_feature_view(spark, tables_dir: str) -> DataFrame:
    """Publish and return the online view of user_orders (latest stored state per cpf)."""
    return publish_online(_t(spark, tables_dir, "order_count_history"), ORDER_COUNTS, "user_orders")


def chargeback_online_view(spark, tables_dir: str) -> DataFrame:
    """Publish and return the online view of user_chargebacks."""
    return publish_online(
        _t(spark, tables_dir, "chargeback_count_history"), CHARGEBACK_COUNTS, "user_chargebacks"
    )


def feature_state_as_of_date(spark, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each cpf's stored order-count state in force at ``as_of``."""
    return feature_state_as_of(_t(spark, tables_dir, "order_count_history"), ORDER_COUNTS, as_of)


def compact_feature_history(spark, tables_dir: str) -> DataFrame:
    """The stored order history in change-only form."""
    return compacted(_t(spark, tables_dir, "order_count_history"), ORDER_COUNTS)


def zero_filled_feature_history(spark, tables_dir: str) -> DataFrame:
    """The stored chargeback history with NULL counts filled with 0."""
    return zero_filled(_t(spark, tables_dir, "chargeback_count_history"), CHARGEBACK_COUNTS)


def feature_set_declared_projection(spark, tables_dir: str) -> DataFrame:
    """The stored order history conformed to the declared user_orders feature set."""
    return declared_projection(_t(spark, tables_dir, "order_count_history"))


def history_range_read(spark, tables_dir: str, start=RANGE_READ[0], end=RANGE_READ[1]) -> DataFrame:
    """Stored order-history rows of the day partitions in [start, end]."""
    from chronofeat.sources.history import read_history_range
    from chronofeat.sources.tables import table_path
    from chronofeat.session import ensure_utc

    ensure_utc(spark)
    return read_history_range(spark, table_path(tables_dir, "order_count_history"), start, end)


def history_time_ordered_head(spark, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` stored order-history rows in time order, numbered."""
    return time_ordered_head(_t(spark, tables_dir, "order_count_history"), ORDER_COUNTS, n)


def merged_feature_timeline(spark, tables_dir: str) -> DataFrame:
    """Order-count states with the chargeback state in force at each."""
    return merged_timeline(
        _t(spark, tables_dir, "order_count_history"), _t(spark, tables_dir, "chargeback_count_history")
    )


def aligned_feature_timeline(spark, tables_dir: str) -> DataFrame:
    """Both stored histories' states at every time either changes."""
    return aligned_timeline(
        _t(spark, tables_dir, "order_count_history"), _t(spark, tables_dir, "chargeback_count_history")
    )


def user_chargeback_ratio_feature(spark, tables_dir: str) -> DataFrame:
    """30-day chargeback ratio on the joint timeline."""
    aligned = aligned_timeline(
        _t(spark, tables_dir, "order_count_history"),
        _t(spark, tables_dir, "chargeback_count_history"),
        state_flags=True,
    )
    return chargeback_ratio(aligned)


def online_vs_history_drift(spark, tables_dir: str) -> DataFrame:
    """Disagreements between the online store and the latest stored history."""
    return online_drift(
        _t(spark, tables_dir, "online_order_counts"), _t(spark, tables_dir, "order_count_history"), ORDER_COUNTS
    )


def online_state_upsert(spark, tables_dir: str) -> DataFrame:
    """Merge the latest stored states into the online table; write it as its next version."""
    from chronofeat.session import lasting_folder
    from chronofeat.sinks.online import write_online_table

    merged = online_upsert(
        _t(spark, tables_dir, "online_order_counts"), _t(spark, tables_dir, "order_count_history"), ORDER_COUNTS
    )
    return write_online_table(merged, lasting_folder(spark, "tables/online_order_counts"))


def serving_snapshot_job(spark, tables_dir: str, as_of=SERVING_AS_OF) -> DataFrame:
    """Both feature states of every active registered user at ``as_of``."""
    return serving_snapshot(
        _t(spark, tables_dir, "user_registry"),
        _t(spark, tables_dir, "order_count_history"),
        _t(spark, tables_dir, "chargeback_count_history"),
        as_of,
    )


def feature_history_quality_audit(spark, tables_dir: str) -> DataFrame:
    """Per-day-partition quality counters of both stored histories."""
    return history_quality_audit(
        {
            "order_count_history": (_t(spark, tables_dir, "order_count_history"), ORDER_COUNTS),
            "chargeback_count_history": (_t(spark, tables_dir, "chargeback_count_history"), CHARGEBACK_COUNTS),
        }
    )


def order_point_in_time_lookup(spark, tables_dir: str) -> DataFrame:
    """Every raw order row with the stored order-count state in force at its order time."""
    from chronofeat.sources.order_events import order_events_typed

    raw = order_events_typed(_t(spark, tables_dir, "order_events")).select(
        "order_id", "cpf", "order_time", "received_at"
    )
    states = resolved_states(
        _t(spark, tables_dir, "order_count_history").select("cpf", "timestamp", *ORDER_COUNTS, *PARTITION_COLUMNS),
        ORDER_COUNTS,
    ).select("cpf", "timestamp", *ORDER_COUNTS)
    joined = asof_join(raw, states, ["cpf"], "order_time", "timestamp", "_s")
    return joined.select(
        "order_id",
        "cpf",
        "order_time",
        "received_at",
        F.col("_s.timestamp").alias("state_timestamp"),
        *[F.col(f"_s.{c}").alias(c) for c in ORDER_COUNTS],
    )
