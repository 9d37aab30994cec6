"""Change messages for complaint cases: orphans, current state, status history.

Messages may arrive more than once (identical copies), out of time order,
and for cases that have no complaint record.  Everything here is keyed by
case number (``protocol``); time order within a case is (time, update_id).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querela.functions.measures import rounded_ratio
from querela.operators.numbering import number_integers, number_rows
from querela.operators.repeated import split_repeated
from querela.operators.versions import Versions, path_exists
from querela.plans.reports import with_opening
from querela.schema import COMPLAINT_SCHEMA
from querela.session import stored

STATE_FIELDS = ["status", "evaluation", "answered", "closed_at", "rating", "response_days"]
STATE_COLUMNS = ["protocol", "company", *STATE_FIELDS, "last_changed_at", "updates_applied"]


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id (copies are identical rows, so a plain distinct is exact)."""
    return updates.distinct()


def orphan_updates(updates: DataFrame, rows: DataFrame) -> DataFrame:
    """Messages whose case number matches no complaint record (exact text)."""
    msgs = updates.select("update_id", "protocol", "changed_at").distinct()
    known = rows.select("protocol").distinct()
    return msgs.join(known, "protocol", "left_anti").select("update_id", "protocol", "changed_at")


def first_records(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``protocol`` and the given columns of each case's first record (smallest ``src_order``)."""
    first = F.min(F.struct("src_order", *columns)).alias("first")
    return rows.groupBy("protocol").agg(first).select("protocol", *[F.col(f"first.{c}").alias(c) for c in columns])


def latest_records(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``protocol``, ``src_order`` and the given columns of each case's last record (largest ``src_order``)."""
    once, several = split_repeated(rows.select("protocol", "src_order", *columns), ["protocol"])
    last = several.groupBy("protocol").agg(F.max(F.struct("src_order", *columns)).alias("last"))
    return once.union(last.select("protocol", "last.*"))


# --------------------------------------------------------------------------- current state

def _stamp() -> Column:
    return F.struct(F.col("changed_at").alias("at"), F.col("update_id").alias("id"))


def base_state(rows: DataFrame) -> DataFrame:
    """Initial state per case: its latest delivered record (largest src_order).

    Each field carries a NULL stamp, meaning "from the record, not a message".
    """
    return _without_changes(latest_records(rows, ["company", *STATE_FIELDS]))


def _without_changes(records: DataFrame) -> DataFrame:
    cols = [F.col("protocol"), F.col("company")]
    for f in STATE_FIELDS:
        cols += [F.col(f), F.lit(None).cast("struct<at:timestamp_ntz,id:bigint>").alias(f"{f}_stamp")]
    cols += [F.lit(None).cast("timestamp_ntz").alias("last_changed_at"), F.lit(0).cast("long").alias("updates_applied")]
    return records.select(*cols)


def merge_changes(state: DataFrame, messages: DataFrame, applied: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Merge change messages into a case-state frame; returns (new state, applied ids).

    Only messages for known cases and not already in ``applied`` (a frame of
    update_id) are used.  For every field the newest non-NULL value by
    (changed_at, update_id) wins against the value already held, whatever
    order messages arrive in; merging the same messages again changes
    nothing.  Work per case is an aggregation over that case's new messages.
    """
    msgs = distinct_messages(messages).join(state.select("protocol"), "protocol", "left_semi")
    if applied is not None:
        msgs = msgs.join(applied.select("update_id"), "update_id", "left_anti")
    return _with_newest(state, msgs), msgs.select("update_id")


def _with_newest(state: DataFrame, msgs: DataFrame) -> DataFrame:
    """The state after distinct, new messages of known cases."""
    latest = [F.max(F.when(F.col(f).isNotNull(), F.struct(_stamp().alias("s"), F.col(f).alias("v")))).alias(f"_n_{f}")
              for f in STATE_FIELDS]
    per_case = msgs.groupBy("protocol").agg(*latest, F.count("*").alias("_n"), F.max("changed_at").alias("_last"))
    joined = state.join(per_case, "protocol", "left")
    cols = [F.col("protocol"), F.col("company")]
    for f in STATE_FIELDS:
        new = F.col(f"_n_{f}")
        take_new = new.isNotNull() & (F.col(f"{f}_stamp").isNull() | (new["s"] > F.col(f"{f}_stamp")))
        cols += [F.when(take_new, new["v"]).otherwise(F.col(f)).alias(f),
                 F.when(take_new, new["s"]).otherwise(F.col(f"{f}_stamp")).alias(f"{f}_stamp")]
    cols += [F.greatest("last_changed_at", "_last").alias("last_changed_at"),
             (F.col("updates_applied") + F.coalesce("_n", F.lit(0))).cast("long").alias("updates_applied")]
    return joined.select(*cols)


def public_state(state: DataFrame) -> DataFrame:
    return state.select(*STATE_COLUMNS)


# --------------------------------------------------------------------------- status events

def status_events(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """(protocol, at, kind, update_id, status): the first record's status, then messages.

    ``kind`` 0 is the base record (first on time ties), 1 a message with a
    status.  Only cases with a complaint record are included.
    """
    base = rows.groupBy("protocol").agg(F.min(F.struct("src_order", "loaded_at", "status")).alias("_b")).select(
        "protocol", F.col("_b.loaded_at").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("update_id"), F.col("_b.status").alias("status"))
    msgs = (distinct_messages(updates.select("update_id", "protocol", "changed_at", "status"))
            .where(F.col("status").isNotNull())
            .join(rows.select("protocol").distinct(), "protocol", "left_semi")
            .select("protocol", F.col("changed_at").alias("at"), F.lit(1).alias("kind"), "update_id", "status"))
    return base.unionByName(msgs)


_EVENT_ORDER = ["protocol", "at", "kind", "update_id"]


def _positioned(events: DataFrame) -> DataFrame:
    """Events with a global position ``_g`` in (case, time, kind, update_id) order.

    The numbering range-partitions on the full sort key, so the events of one
    very busy case are spread over several tasks instead of one.
    """
    return number_rows(events, _EVENT_ORDER, "_g")


def _with_previous(df: DataFrame, pos: str, fields: list[str]) -> DataFrame:
    """Attach the previous row's fields (``_prev_*``) when it belongs to the same case.

    A self-join on position - 1: the key is unique, so it balances whatever
    the case sizes are.
    """
    prev = df.select((F.col(pos) + 1).alias(pos), F.col("protocol").alias("_prev_protocol"),
                     *[F.col(f).alias(f"_prev_{f}") for f in fields])
    joined = df.join(prev, pos, "left")
    same = F.col("_prev_protocol") == F.col("protocol")
    return joined.select(*df.columns, F.coalesce(same, F.lit(False)).alias("_has_prev"),
                         *[F.when(same, F.col(f"_prev_{f}")).alias(f"_prev_{f}") for f in fields])


def status_history(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-2 history: one dated version per change of status.

    An event repeating the previous status is dropped (comparing with the
    immediately previous event is the same as comparing with the previous
    kept one, since a dropped event equals it).  Versions and validity ends
    come from positions among the kept events; no step needs a whole case in
    one task.
    """
    events = _with_previous(_positioned(status_events(rows, updates)), "_g", ["status"])
    kept = events.where(~F.col("_has_prev") | ~F.col("status").eqNullSafe(F.col("_prev_status")))
    numbered = number_integers(kept.select("protocol", "at", "status", "_g"), "_g", "_k")
    first = numbered.groupBy("protocol").agg(F.min("_k").alias("_first"))
    nxt = numbered.select((F.col("_k") - 1).alias("_k"), F.col("protocol").alias("_next_protocol"),
                          F.col("at").alias("_next_at"))
    out = numbered.join(first, "protocol").join(nxt, "_k", "left")
    valid_to = F.when(F.col("_next_protocol") == F.col("protocol"), F.col("_next_at"))
    return out.select("protocol", (F.col("_k") - F.col("_first") + 1).cast("long").alias("version"), "status",
                      F.col("at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def reopened_cases(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Cases whose status went from closed back to not closed, with the step count."""
    closed = is_closed(F.col("status"))
    events = _positioned(status_events(rows, updates).withColumn("_closed", closed))
    steps = _with_previous(events, "_g", ["_closed"])
    reopen = F.col("_has_prev") & F.col("_prev__closed") & ~F.col("_closed")
    per_case = steps.groupBy("protocol").agg(
        F.count_if(reopen).alias("reopenings"),
        F.max(F.struct("at", "kind", "update_id", "status")).alias("_last"))
    return per_case.where(F.col("reopenings") > 0).select("protocol", "reopenings", F.col("_last.status").alias("last_status"))


# --------------------------------------------------------------------------- resolution and deliveries

def is_closed(status: Column) -> Column:
    return F.coalesce(F.upper(F.trim(status)).startswith("CLOSED"), F.lit(False))


def case_resolution_time(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Mean days from a case's first record to the message that first closed it, per company and opening month.

    Cases closed on arrival are counted apart; messages from before the first record close nothing.
    """
    first = with_opening(first_records(rows, ["company", "opened_at", "loaded_at", "status"]))
    first = first.withColumn("on_arrival", is_closed(F.col("status")))
    closing = updates.where(is_closed(F.col("status"))).select("protocol", "changed_at")
    closed = (first.where(~F.col("on_arrival")).select("protocol", "loaded_at").join(closing, "protocol")
              .where(F.col("changed_at") >= F.col("loaded_at")).groupBy("protocol").agg(F.min("changed_at").alias("closed")))
    days = F.datediff("closed", "loaded_at")
    return first.join(closed, "protocol", "left").groupBy("company", "opened_year", "opened_month").agg(
        F.count("*").alias("cases"), F.count_if("on_arrival").alias("closed_on_arrival"), F.count("closed").alias("resolved"),
        rounded_ratio(F.sum(days), F.count("closed")).alias("avg_resolution_days"))


def delivery_reconciliation(deliveries: DataFrame, updates: DataFrame, rows: DataFrame) -> DataFrame:
    """Messages per delivery, with repeats, messages that never arrived and messages for unknown cases.

    One more row, without a name, covers messages that no delivery lists.
    """
    cases = rows.select("protocol").distinct().withColumn("known", F.lit(True))
    messages = (updates.select("update_id", "protocol").distinct().join(cases, "protocol", "left")
                .select("update_id", F.lit(True).alias("arrived"), F.col("known").isNull().alias("orphan")))
    first = deliveries.groupBy("update_id").agg(F.min(F.struct("delivered_at", "delivery_row_id")).alias("first"))
    listed = deliveries.join(first, "update_id").join(messages, "update_id", "left").groupBy("delivery_name").agg(
        F.min("delivered_at").alias("delivered_at"), F.count("*").alias("messages"),
        F.count_if(F.col("first.delivery_row_id") != F.col("delivery_row_id")).alias("duplicates"),
        F.count_if(F.col("arrived").isNull()).alias("missing"), F.count_if("orphan").alias("orphans"))
    unlisted = messages.join(first, "update_id", "left_anti").agg(F.count("*").alias("messages"), F.count_if("orphan").alias("orphans"))
    zero = F.lit(0).cast("long")
    return listed.union(unlisted.select(F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz"), "messages", zero, zero, "orphans"))


# --------------------------------------------------------------------------- stored case state

CASES_PER_BUCKET = 1_000_000
HANDLED_SCHEMA = "update_id long, protocol string, changed_at timestamp_ntz, known boolean"
BUCKETS_SCHEMA = "bucket int, state string, handled string"


class CaseStateTable:
    """The current state of all cases, stored in buckets by case number.

    Each bucket also lists the messages it has handled, so a merge only opens
    the buckets that its messages belong to.  It writes what it changes and a
    list of all current buckets to one new folder, which counts once it is
    logged; a merge that stops halfway leaves nothing behind and can be run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.versions = spark, Versions(spark, path)
        self.state_schema = _without_changes(spark.createDataFrame([], COMPLAINT_SCHEMA)).schema

    def create(self, rows: DataFrame, cases_per_bucket: int = CASES_PER_BUCKET) -> None:
        """Store the latest record of each case; the number of buckets follows the number of cases."""
        state = stored(base_state(rows), "cases")
        buckets = range(state.count() // cases_per_bucket + 1)
        self._publish({b: (None, None) for b in buckets}, state, buckets)

    def _publish(self, current: dict[int, tuple], state: DataFrame | None, changed: Iterable[int],
                 handled: DataFrame | None = None, touched: Iterable[int] = ()) -> None:
        """Store new contents of the ``changed`` buckets and new message lists of the ``touched`` ones."""
        folder, bucket = self.versions.new_folder(), _bucket(len(current))
        for name, rows in (("state", state), ("handled", handled)):
            if rows is not None:
                rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{folder}/{name}")
        changed, touched = set(changed), set(touched)
        listed = [(b, f"{folder}/state/bucket={b}" if b in changed else old, f"{folder}/handled/bucket={b}" if b in touched else before)
                  for b, (old, before) in current.items()]
        self.spark.createDataFrame(listed, BUCKETS_SCHEMA).coalesce(1).write.parquet(f"{folder}/buckets")
        self.versions.record(self.versions.next_number(), folder)

    def _buckets(self) -> dict[int, tuple[str, str | None]]:
        """Where each bucket's cases and handled messages are."""
        return {r.bucket: (r.state, r.handled) for r in self.spark.read.parquet(f"{self.versions.newest()}/buckets").collect()}

    def _read(self, paths: Iterable[str | None], schema: T.StructType | str) -> DataFrame:
        present = [p for p in paths if p and path_exists(self.spark, p)]  # an empty bucket has no folder
        return self.spark.read.schema(schema).parquet(*present) if present else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The current state of every case."""
        return self._read([state for state, _ in self._buckets().values()], self.state_schema)

    def orphans(self) -> DataFrame:
        """Messages whose case is unknown, each reported once."""
        handled = self._read([handled for _, handled in self._buckets().values()], HANDLED_SCHEMA)
        return handled.where(~F.col("known")).drop("known")

    def merge(self, messages: DataFrame) -> int:
        """Merge change messages and return how many were new; used ones and known orphans are skipped.

        Only buckets that the messages belong to are opened, and only those with a new message written again.
        """
        buckets = self._buckets()
        bucket = _bucket(len(buckets)).alias("bucket")

        def holding(rows: DataFrame) -> list[int]:
            return [r.bucket for r in rows.select(bucket).distinct().collect()]

        messages = distinct_messages(messages.select("update_id", "protocol", "changed_at", *STATE_FIELDS))
        met = holding(messages)
        handled = self._read([buckets[b][1] for b in met], HANDLED_SCHEMA)
        cases = self._read([buckets[b][0] for b in met], self.state_schema).select("protocol", F.lit(True).alias("known"))
        messages = messages.join(handled, "update_id", "left_anti").join(cases, "protocol", "left")
        messages = stored(messages.withColumn("known", F.coalesce("known", F.lit(False))), "messages")
        known, touched = messages.where("known").drop("known"), holding(messages)
        if touched:
            changed = holding(known)
            state = _with_newest(self._read([buckets[b][0] for b in changed], self.state_schema), known) if changed else None
            before = self._read([buckets[b][1] for b in touched], HANDLED_SCHEMA)
            self._publish(buckets, state, changed, before.unionByName(messages.select(before.columns)), touched)
        return known.count()


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("protocol"), F.lit(buckets)).cast("int")
