"""History-keeping operators: latest version per key, type 2 dimensions,
and as-of lookups of the version valid at a time.

All of them avoid gathering one key's rows into one task, since a single key
(a large customer account) may hold a large share of the data:

* ``latest_per_key`` keeps the best row per key with ``row_number() = 1``,
  which Spark limits per key inside each task before the shuffle.
* ``scd2_versions`` compares each change with the previous one through a
  join on dense global sequence numbers instead of a window per key.
* ``asof_lookup`` sorts events and versions together by range partitioning
  (which splits a hot key across partitions) and carries the latest version
  forward inside each partition; the one version that crosses each partition
  boundary is collected (one row per partition) and broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_keys
from starloom.sources.store import shared_root


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls count as smallest).

    Written as ``row_number() = 1`` so that Spark limits each key to its best
    row inside every map task before the shuffle; a key holding a large share
    of the rows therefore sends at most one row per task.  The remaining
    columns break ties, so the pick does not depend on row order.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    ranking = [F.col(c).desc_nulls_last() for c in order + rest]
    w = Window.partitionBy(*key).orderBy(*ranking)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _scratch(df: DataFrame, purpose: str) -> str:
    return f"{shared_root(df.sparkSession)}/starloom_work/{purpose}_{uuid.uuid4().hex}"


def scd2_versions(
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str,
    tiebreak: str,
    sk: str = "customer_sk",
) -> DataFrame:
    """Type 2 versions: a change opens a version only when a tracked value differs (null equals null).

    Columns: sk, key, tracked..., effective_date, end_date, current_flag, tiebreak.
    end_date is the next version's effective_date (null for the last one).
    """
    tracked = list(tracked)
    base = changes.select(key, ts, tiebreak, *tracked)
    seq, _ = dense_keys(base, [key, ts, tiebreak], "_seq", scratch=_scratch(changes, "scd2_seq"))
    prev = seq.select(
        (F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_pk"), *[F.col(t).alias(f"_p_{t}") for t in tracked]
    )
    same = F.col("_pk") == F.col(key)
    for t in tracked:
        same = same & F.col(t).eqNullSafe(F.col(f"_p_{t}"))
    opened = seq.join(prev, "_seq", "left").where(~F.coalesce(same, F.lit(False)))
    versions = opened.select(key, *tracked, F.col(ts).alias("effective_date"), tiebreak)
    keyed, _ = dense_keys(versions, [key, "effective_date", tiebreak], sk, scratch=_scratch(changes, "scd2_sk"))
    nxt = keyed.select((F.col(sk) - 1).alias(sk), F.col(key).alias("_nk"), F.col("effective_date").alias("_next"))
    end = F.when(F.col("_nk") == F.col(key), F.col("_next"))
    return keyed.join(nxt, sk, "left").select(
        sk, key, *tracked, "effective_date", end.alias("end_date"), end.isNull().alias("current_flag"), tiebreak
    )


def asof_lookup(
    events: DataFrame,
    event_key: str,
    event_time: Column,
    versions: DataFrame,
    version_key: str,
    start: str,
    end: str,
    value: str,
    out: str,
    version_order: str | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the version with the same key and start <= time < end.

    A version with a null end is open.  Versions of one key must not overlap
    (each ends where the next starts), so the covering version is the latest
    one starting at or before the event time; ``version_order`` breaks ties
    between versions with the same start.
    """
    spark = events.sparkSession
    ev_cols = events.columns
    vtype = versions.schema[value].dataType
    ver = F.struct(
        F.col(version_key).cast("string").alias("k"), F.col(start).alias("s"), F.col(end).alias("e"), F.col(value).alias("v")
    )
    # Events and versions are stacked with one schema: events carry no version, versions no event.
    ver_schema = versions.select(ver.alias("_ver")).schema["_ver"].dataType
    ev_schema = events.select(F.struct(*[F.col(c) for c in ev_cols]).alias("_ev")).schema["_ev"].dataType
    ev_side = events.select(
        F.col(event_key).cast("string").alias("_k"),
        event_time.cast("timestamp_ntz").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_ev"),
        F.lit(None).cast(ver_schema).alias("_ver"),
        F.lit(None).cast("long").alias("_tb"),
    )
    ver_side = versions.select(
        F.col(version_key).cast("string").alias("_k"),
        F.col(start).cast("timestamp_ntz").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(ev_schema).alias("_ev"),
        ver.alias("_ver"),
        (F.col(version_order).cast("long") if version_order else F.lit(None).cast("long")).alias("_tb"),
    )
    order = [F.col("_k").asc_nulls_first(), F.col("_t").asc_nulls_first(), F.col("_kind").asc(), F.col("_tb").asc()]
    # Events of one key and moment may be very many; their own values let the range bounds split them.
    order.append(F.xxhash64("_ev").asc())
    path = _scratch(events, "asof")
    (
        ev_side.unionByName(ver_side)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(path)
    )
    tagged = spark.read.parquet(path).withColumn("_part", F.shiftright("_pos", 33))
    # The last version of each partition (null when it holds none), one row per partition.
    last_version_pos = F.when(F.col("_kind") == 0, F.col("_pos"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    lasts = tagged.groupBy("_part").agg(F.max_by("_ver", last_version_pos).alias("_last"))
    carry = lasts.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    carry.write.mode("errorifexists").parquet(f"{path}-carry")
    carry = spark.read.schema(carry.schema).parquet(f"{path}-carry")
    w = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    current = F.last(F.col("_ver"), ignorenulls=True).over(w)
    walked = tagged.withColumn("_cur", current).where(F.col("_kind") == 1)
    walked = walked.join(F.broadcast(carry), "_part", "left").withColumn(
        "_cur", F.coalesce(F.col("_cur"), F.col("_carry"))
    )
    hit = (
        (F.col("_cur.k") == F.col("_k"))
        & (F.col("_cur.s") <= F.col("_t"))
        & (F.col("_cur.e").isNull() | (F.col("_cur.e") > F.col("_t")))
    )
    return walked.select(
        *[F.col("_ev").getField(c).alias(c) for c in ev_cols],
        F.when(hit, F.col("_cur.v")).cast(vtype).alias(out),
    )
