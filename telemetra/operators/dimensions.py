"""Dimension tables kept current from the database change log.

The change log holds envelopes (``seq``, ``op``, ``before``, ``after``,
``source``). The row image is ``before`` for a delete and ``after`` otherwise.
Per key only the envelopes after its last delete count, a final delete
removes the key, and each attribute takes the newest non-null value written
(an update to null keeps the old value). All of this is a per-key aggregate:
no ordering window, no driver-side replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.json_text import is_object
from telemetra.operators.scan import PREV_NONNULL, Scan, ordered_scan
from telemetra.schemas import CAR_INFO_FIELDS, DATE_CODE_FIELDS, DIM5

SYNCED_TABLES = ("car_info", "car_date_code")
TABLE_KEYS = {"car_info": "id", "car_date_code": "dic_id"}
TABLE_FIELDS = {"car_info": CAR_INFO_FIELDS, "car_date_code": DATE_CODE_FIELDS}


def route_changes(changes: DataFrame, tables: tuple[str, ...] = SYNCED_TABLES) -> DataFrame:
    """Envelopes of the synced tables, with ``source_table``; others dropped."""
    return changes.where(F.col("source.table").isin(*tables)).select(
        "seq", "op", "before", "after", F.col("source.table").alias("source_table")
    )


def split_by_table(
    changes: DataFrame, tables: tuple[str, ...] = SYNCED_TABLES
) -> dict[str, DataFrame]:
    """One change stream per synced table."""
    routed = route_changes(changes, tables)
    return {t: routed.where(F.col("source_table") == t) for t in tables}


def _image(op: Column, before: Column, after: Column) -> Column:
    return F.when(op == "d", before).otherwise(after)


def normalise_changes(changes: DataFrame) -> DataFrame:
    """Row image, op, row key and target table (``dim_`` + table) per seq."""
    routed = route_changes(changes).dropDuplicates(["seq"])
    data = _image(F.col("op"), F.col("before"), F.col("after"))
    key = F.when(
        F.col("source_table") == "car_info", F.get_json_object(data, "$.id")
    ).otherwise(F.get_json_object(data, "$.dic_id"))
    return routed.select(
        "seq",
        "op",
        F.when(is_object(data), key).alias("row_key"),
        F.concat(F.lit("dim_"), F.col("source_table")).alias("sink_table"),
        data.alias("data"),
    )


def change_images(changes: DataFrame, table: str) -> DataFrame:
    """Parsed row images of one table: seq, op, capture time and fields.

    Envelopes repeated under the same seq count once; images that are not
    JSON objects or lack the key are skipped. Values are kept as text.
    """
    fields = TABLE_FIELDS[table]
    key = TABLE_KEYS[table]
    schema = ", ".join(f"`{f}` string" for f in fields)
    env = changes.where(F.col("source.table") == table).dropDuplicates(["seq"])
    image = _image(F.col("op"), F.col("before"), F.col("after"))
    parsed = env.where(is_object(image)).select(
        "seq",
        "op",
        F.col("source.ts_ms").alias("src_ts"),
        F.from_json(image, schema).alias("_img"),
    )
    return parsed.select("seq", "op", "src_ts", *[F.col(f"_img.{f}").alias(f) for f in fields]).where(
        F.col(key).isNotNull()
    )


def state_aggregates(attrs: list[str]) -> list[tuple[str, Column]]:
    """(name, aggregate) pairs that fold a key's envelopes into its state."""
    is_del = F.col("op") == "d"
    aggs = [
        ("_last_seq", F.max("seq")),
        ("_last_del", F.max(F.when(is_del, F.col("seq")))),
    ]
    for a in attrs:
        writes = ~is_del & F.col(a).isNotNull()
        aggs.append((a, F.max_by(F.col(a), F.when(writes, F.col("seq")))))
        aggs.append((f"_seq_{a}", F.max(F.when(writes, F.col("seq")))))
    return aggs


def _present_state(key: str, attrs: list[str]) -> tuple[Column, list[Column]]:
    last_del = F.col("_last_del")
    present = last_del.isNull() | (F.col("_last_seq") > last_del)
    values = [
        F.when(last_del.isNull() | (F.col(f"_seq_{a}") > last_del), F.col(a)).alias(a)
        for a in attrs
    ]
    return present, [F.col(key), *values]


def sync_dimension(images: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Current table: one row per live key with its latest non-null values."""
    g = images.groupBy(key).agg(*[agg.alias(n) for n, agg in state_aggregates(attrs)])
    present, cols = _present_state(key, attrs)
    return g.where(present).select(*cols)


def car_register(changes: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """The vehicle register from the change log, optionally as it stood at
    ``as_of_ms`` (envelopes captured at or before that instant)."""
    images = change_images(changes, "car_info")
    if as_of_ms is not None:
        images = images.where(F.col("src_ts") <= F.lit(as_of_ms))
    return sync_dimension(images, "id", DIM5)


def date_code_table(changes: DataFrame) -> DataFrame:
    return sync_dimension(change_images(changes, "car_date_code"), "dic_id", ["dic_code", "code_date"])


def register_history(images: DataFrame) -> DataFrame:
    """Register state per vehicle from each instant on at which it changes.

    ``images`` are those of ``change_images``. One row per (id, ``valid_from``): the
    state after every envelope captured at or before ``valid_from``, with ``present``
    false once deleted. Capture instants need not follow log order; the state is still
    the log-ordered fold of the envelopes captured by then. Envelopes without a capture
    instant are left out, and so are instants that change nothing.
    """
    captured = images.where(F.col("src_ts").isNotNull())
    by_id = Window.partitionBy("id").orderBy("src_ts")
    w = by_id.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = [agg.over(w).alias(n) for n, agg in state_aggregates(DIM5)]
    h = captured.select("id", "src_ts", *running).dropDuplicates(["id", "src_ts"])
    present, cols = _present_state("id", DIM5)
    h = h.select(*cols, F.col("src_ts").alias("valid_from"), present.alias("present"))
    state = F.struct("present", *DIM5)
    before = F.lag(state).over(Window.partitionBy("id").orderBy("valid_from"))
    return h.withColumn("_same", state.eqNullSafe(before)).where("not _same").drop("_same")


def register_spans(history: DataFrame) -> DataFrame:
    """Each vehicle's unbroken spans of equal attributes: ``valid_from`` (included) to
    ``valid_to`` (excluded; null while the span lasts)."""
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return history.withColumn("_to", until).where("present").select(
        "id",
        *DIM5,
        F.timestamp_millis("valid_from").alias("valid_from"),
        F.timestamp_millis("_to").alias("valid_to"),
    )


def field_changes(changes: DataFrame) -> DataFrame:
    """Every field that the change log writes to a dimension table, whatever its name.

    One row per envelope and non-null field: ``sink_table``, ``row_key``, ``field``,
    ``value`` as text, and ``seq``. A delete gives one row without a field. Images that
    are no JSON object or have no key are skipped.
    """
    fields = F.map_entries(F.map_filter(F.from_json("data", "map<string,string>"), lambda k, v: v.isNotNull()))
    nothing = F.lit(None).cast("string")
    deleted = F.array(F.struct(nothing.alias("key"), nothing.alias("value")))
    return normalise_changes(changes).where(F.col("row_key").isNotNull()).select(
        "sink_table", "row_key", "seq", F.inline(F.when(F.col("op") == "d", deleted).otherwise(fields)).alias("field", "value")
    )


def fold_fields(writes: DataFrame) -> DataFrame:
    """The newest value of each field, and the newest delete of each key.

    Fields written before their key's last delete go. The result can be folded again
    together with later or repeated writes, in any order.
    """
    newest = writes.groupBy("sink_table", "row_key", "field").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )
    deleted = F.max(F.when(F.col("field").isNull(), F.col("seq"))).over(Window.partitionBy("sink_table", "row_key"))
    kept = F.col("field").isNull() | F.col("_deleted").isNull() | (F.col("seq") > F.col("_deleted"))
    return newest.withColumn("_deleted", deleted).where(kept).drop("_deleted")


def wide_dimension(fields: DataFrame, sink_table: str, key: str, columns: list[str]) -> DataFrame:
    """One row per key of a dimension table from its folded fields."""
    rows = fields.where((F.col("sink_table") == sink_table) & F.col("field").isNotNull())
    values = [F.max(F.when(F.col("field") == c, F.col("value"))).alias(c) for c in columns]
    return rows.groupBy(F.col("row_key").alias(key)).agg(*values)


def enrich_as_of(summary: DataFrame, history: DataFrame, attrs: list[str], at: str = "edt") -> DataFrame:
    """Attach register attributes as they stood at each row's ``at`` instant.

    An as-of join: per vehicle, the latest history row with ``valid_from`` at
    or before the instant. Rows of unknown or deleted vehicles get nulls.
    """
    probe = summary.select(
        F.col("vin").alias("_k"),
        F.unix_millis(F.col(at)).alias("_at"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_from"),
    ).distinct()
    marks = history.select(
        F.col("id").alias("_k"),
        F.col("valid_from").alias("_at"),
        F.lit(0).alias("_kind"),
        F.col("valid_from").alias("_from"),
    )
    found = ordered_scan(
        probe.unionByName(marks),
        ["_k"],
        "_at",
        ["_at", "_kind"],
        [Scan(PREV_NONNULL, "_from", "_hit")],
        slice_width=86_400_000,
    ).where(F.col("_kind") == 1)
    state = history.where("present").select(
        F.col("id").alias("_k"), F.col("valid_from").alias("_hit"), *attrs
    )
    lookup = found.join(state, on=["_k", "_hit"], how="inner").select(
        F.col("_k").alias("_lk_vin"),
        F.timestamp_millis(F.col("_at")).alias("_lk_at"),
        *[F.col(a).alias(f"_lk_{a}") for a in attrs],
    )
    cond = (F.col("vin") == F.col("_lk_vin")) & (F.col(at) == F.col("_lk_at"))
    return summary.join(lookup, on=cond, how="left").select(
        *summary.columns, *[F.col(f"_lk_{a}").alias(a) for a in attrs]
    )


def enrich(summary: DataFrame, register: DataFrame, attrs: list[str]) -> DataFrame:
    """Many-to-one lookup ``vin = id`` after aggregation.

    No broadcast hint: the register grows with the fleet, so adaptive
    execution broadcasts it only when its measured size allows.
    """
    reg = register.select(F.col("id").alias("_id"), *attrs)
    return summary.join(reg, summary["vin"] == reg["_id"], "left").drop("_id")


def compact_changelog(changes: DataFrame) -> DataFrame:
    """Keyed changelog of the register: newest envelope per id wins whole, a
    delete (null ``after``) leaves a tombstone, so the id is absent."""
    env = changes.where(F.col("source.table") == "car_info").dropDuplicates(["seq"])
    key = F.when(F.col("after").isNotNull(), F.get_json_object("after", "$.id")).otherwise(
        F.get_json_object("before", "$.id")
    )
    keyed = env.select(key.alias("id"), "seq", "after").where(F.col("id").isNotNull())
    newest = keyed.groupBy("id").agg(F.max_by(F.col("after"), F.col("seq")).alias("value"))
    # max_by returns the winner's value, null when the winner is a delete.
    return newest.where(F.col("value").isNotNull()).select("id", "value")


def decode(table: DataFrame, dictionary: DataFrame, code: str = "dic_code") -> DataFrame:
    """Add ``dic_name`` by exact code."""
    d = dictionary.select(F.col("dic_code").alias("_code"), F.col("info.dic_name").alias("dic_name"))
    return table.join(d, table[code] == d["_code"], "left").drop("_code")


def register_diff(snapshot: DataFrame, current: DataFrame, attrs: list[str] = DIM5) -> DataFrame:
    """Vehicles added, removed or changed between two registers."""
    s = snapshot.select(F.col("id"), *[F.col(a).alias(f"_s_{a}") for a in attrs]).withColumn("_in_s", F.lit(True))
    c = current.select(F.col("id"), *[F.col(a).alias(f"_c_{a}") for a in attrs]).withColumn("_in_c", F.lit(True))
    j = s.join(c, on="id", how="full_outer")
    in_s, in_c = F.col("_in_s").isNotNull(), F.col("_in_c").isNotNull()
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_s_{a}").eqNullSafe(F.col(f"_c_{a}")), F.lit(a)) for a in attrs]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(in_s & in_c & (F.size(diffs) > 0), F.lit("changed"))
        .when(in_c & ~in_s, F.lit("added"))
        .when(in_s & ~in_c, F.lit("removed"))
    )
    empty = F.array().cast("array<string>")
    return j.select(
        "id",
        status.alias("status"),
        F.when(in_s & in_c, diffs).otherwise(empty).alias("changed_fields"),
    ).where(F.col("status").isNotNull())
