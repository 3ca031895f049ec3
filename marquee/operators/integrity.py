"""Integrity rules of the event tables as set-based validation jobs.

Each check is one pass over a batch (plus a join to the parent keys for
references) and tags every failing row with the *first* rule it breaks,
instead of aborting a whole load on the first bad row.  Deletes and key
changes return new tables; nothing is updated in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_run_dir

# Whole-text contact patterns: an address with a dotted domain ending in two
# or more letters, and a phone made of digits only.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PHONE_PATTERN = r"^[0-9]*\z"
PHONE_LENGTH = (7, 15)

# Key offset given to every activity by the rekey job.
REKEY_OFFSET = 1_000_000_000_000_000


@dataclass
class TableRules:
    """Column rules of one table: required columns, text limits (characters) and
    value checks written as SQL predicates."""

    key: list[str]
    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    checks: list[tuple[str, str]] = field(default_factory=list)


# The column rules of the event tables, checked in this order per row:
# required values, text lengths (characters), then value checks.
COLUMN_RULES: dict[str, TableRules] = {
    "attendees": TableRules(["attendee_id"], ["name"], {"name": 100, "phone": 20, "email": 100}),
    "venues": TableRules(["venue_id"], ["capacity"], {"address": 255, "town": 100},
                         [("capacity", "capacity < 1")]),
    "activities": TableRules(["activity_id"], ["name", "starts_at"], {"name": 100, "address": 255}),
    "artists": TableRules(["artist_id"], ["name"], {"name": 100}),
    "shows": TableRules(["show_id"], ["name", "starts_at", "venue_id", "activity_id"], {"name": 100}),
    "bookings": TableRules(["activity_id", "artist_id"], ["fee"], {}, [("fee", "fee <= 0")]),
}

# Primary keys; attendance's composite key is the (show, attendee) pair.
PRIMARY_KEYS: dict[str, list[str]] = {
    "attendees": ["attendee_id"],
    "venues": ["venue_id"],
    "activities": ["activity_id"],
    "artists": ["artist_id"],
    "shows": ["show_id"],
    "attendance": ["show_id", "attendee_id"],
    "bookings": ["activity_id", "artist_id"],
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("shows", "venue_id", "venues", "venue_id"),
    ("shows", "activity_id", "activities", "activity_id"),
    ("attendance", "show_id", "shows", "show_id"),
    ("attendance", "attendee_id", "attendees", "attendee_id"),
    ("bookings", "activity_id", "activities", "activity_id"),
    ("bookings", "artist_id", "artists", "artist_id"),
]

# How a child row is named in the foreign-key check reports.
CHILD_KEYS: dict[str, list[str]] = {"shows": ["show_id"], "attendance": ["request_id"],
                                    "bookings": ["activity_id", "artist_id"]}


def key_text(columns: list[str]) -> Column:
    """A key as text, composite parts joined by ':'."""
    parts = [F.col(c).cast("string") for c in columns]
    return parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)


def first_failure(rules: TableRules) -> Column:
    """The first broken rule of a row, or null.  A rule on a null value passes,
    except the required-value rule."""
    out = None
    conditions = [("not_null", F.col(c).isNull()) for c in rules.not_null]
    conditions += [("length", F.char_length(F.col(c)) > n) for c, n in rules.max_length.items()]
    conditions += [(reason, F.expr(sql)) for reason, sql in rules.checks]
    for reason, cond in conditions:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def column_failures(table: str, df: DataFrame, rules: TableRules | None = None) -> DataFrame:
    """(table_name, row_key, reason) for every row of ``df`` breaking a column rule."""
    rules = rules or COLUMN_RULES[table]
    return (df.select(F.lit(table).alias("table_name"), key_text(rules.key).alias("row_key"),
                      first_failure(rules).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Column-rule failures of every table of ``tables`` that has rules."""
    parts = [column_failures(name, df) for name, df in tables.items() if name in COLUMN_RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(table: str, df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """(table_name, row_key, copies, differing) for key values held by several rows.

    ``differing`` is true when the copies are not all equal in every column:
    when a column's least and greatest value differ, or only some are null.
    This needs one small row per key instead of every distinct whole row, and
    a key with many copies is reduced before the shuffle.
    """
    key = key or PRIMARY_KEYS[table]
    rest = [c for c in df.columns if c not in key]
    bounds = [f(c).alias(f"_{n}_{c}") for c in rest for n, f in (("least", F.min), ("most", F.max), ("filled", F.count))]
    differing = F.lit(False)
    for c in rest:
        some_null = (F.col(f"_filled_{c}") > 0) & (F.col(f"_filled_{c}") < F.col("copies"))
        differing = differing | some_null | ~F.col(f"_least_{c}").eqNullSafe(F.col(f"_most_{c}"))
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), *bounds)
            .filter(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), key_text(key).alias("row_key"), "copies",
                    differing.alias("differing")))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_first(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row per key in ``order`` (a full, deterministic order of the rows).

    Implemented as ``min`` over a struct led by the order values, an
    aggregation with a map-side partial step, so a heavily repeated key is
    reduced before its rows are shuffled.
    """
    names = [f"_o{i}" for i in range(len(order))]
    rest = [c for c in df.columns]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, names)], *[F.col(c) for c in rest])
    return df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in key]).agg(F.min(packed).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in rest])


def missing_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(relation, child_key, missing_id) for every child row whose parent is absent.

    Each child is anti-joined to the distinct parent keys; repeated child rows
    give repeated output rows.
    """
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].select(F.col(parent_column).alias(column)).distinct()
        orphans = tables[child].filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
        parts.append(orphans.select(F.lit(f"{child}.{column}").alias("relation"),
                                    key_text(CHILD_KEYS[child]).alias("child_key"),
                                    F.col(column).alias("missing_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contact_failure(email_pattern: str = EMAIL_PATTERN, phone_pattern: str = PHONE_PATTERN,
                    phone_length: tuple[int, int] = PHONE_LENGTH) -> Column:
    """First failing contact rule of an attendee row: email, phone_digits, phone_length."""
    email, phone = F.col("email"), F.col("phone")
    lo, hi = phone_length
    return (F.when(email.isNotNull() & ~email.rlike(email_pattern), F.lit("email"))
            .when(phone.isNotNull() & ~phone.rlike(phone_pattern), F.lit("phone_digits"))
            .when(phone.isNotNull() & ((F.char_length(phone) < lo) | (F.char_length(phone) > hi)),
                  F.lit("phone_length")))


def check_contacts(attendees: DataFrame) -> DataFrame:
    return attendees.select("attendee_id", "name", "phone", "email", contact_failure().alias("reason"))


def check_show_dates(shows: DataFrame, activities: DataFrame) -> DataFrame:
    """Every show with its activity's start; 'before_activity' when it starts earlier.

    A batch of changed shows is checked the same way.
    """
    starts = activities.select("activity_id", F.col("starts_at").alias("activity_starts_at"))
    return (shows.select("show_id", "activity_id", "starts_at").join(starts, "activity_id", "left")
            .select("show_id", "activity_id", "starts_at", "activity_starts_at",
                    F.when(F.col("starts_at") < F.col("activity_starts_at"), F.lit("before_activity"))
                    .alias("reason")))


def dense_numbers(df: DataFrame, order: list[Column], name: str = "new_id", start: int = 1) -> DataFrame:
    """Number rows ``start``, ``start``+1, ... in ``order`` with no gaps, distributed.

    The rows are range-partitioned and sorted; each row's number is the count
    of rows in earlier partitions plus its position in its own partition.  Only
    the per-partition counts (one row per partition) are combined in one place.
    The sorted rows are written once, so that counts and numbers come from the
    same cut into partitions.
    """
    # Rows equal in every order column (copies) get their scan position as a
    # last sort key, so the range partitioner can split even a huge run of
    # copies over several tasks; copies are interchangeable, so any tie order
    # gives a valid numbering.
    ordered = (df.withColumn("_tie", F.monotonically_increasing_id())
               .orderBy(*order, "_tie")
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    path = new_run_dir(df.sparkSession, "dense_numbers")
    ordered.drop("_tie").write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.drop("_tie").schema).parquet(path)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = ordered.join(F.broadcast(offsets), "_part")
    number = F.col("_offset") + (F.col("_pos") - F.col("_base")) + F.lit(start)
    return numbered.select(number.alias(name), *df.columns)


def assign_ids(attendees: DataFrame) -> DataFrame:
    """Auto-increment ids for attendee rows in load order (every row, copies too)."""
    order = [F.col(c).asc_nulls_first() for c in ("signed_up_at", "attendee_id", "phone", "email", "name")]
    return dense_numbers(attendees, order).select("new_id", "attendee_id", "name", "phone", "email",
                                                  "signed_up_at")


def restrict_delete(targets: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """(key, deleted, blocking) for each requested key; referenced keys are refused."""
    refs = child.groupBy(key).agg(F.count(F.lit(1)).alias("_refs"))
    requested = targets.select(key).distinct()
    return (requested.join(refs, key, "left")
            .select(key, F.col("_refs").isNull().alias("deleted"),
                    F.coalesce("_refs", F.lit(0)).alias("blocking")))


def cascade_delete(ids: DataFrame, parent: DataFrame, child: DataFrame, key: str) -> tuple[DataFrame, DataFrame,
                                                                                           DataFrame]:
    """Remove the ``ids`` from ``parent`` and every ``child`` row naming them.

    Returns (report, parent left, child left), the report holding per deleted
    id the parent and child rows removed.
    """
    ids = ids.select(key).distinct()
    parent_rows = parent.join(ids, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("parent_rows"))
    child_rows = child.join(ids, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("child_rows"))
    report = (ids.join(parent_rows, key, "left").join(child_rows, key, "left")
              .select(key, F.coalesce("parent_rows", F.lit(0)).alias("parent_rows"),
                      F.coalesce("child_rows", F.lit(0)).alias("child_rows")))
    return report, parent.join(ids, key, "left_anti"), child.join(ids, key, "left_anti")


def key_mapping(parent: DataFrame, key: str, new_key: Column) -> DataFrame:
    """(old_id, new_id) for every parent key, refusing changes onto an existing key."""
    existing = parent.select(F.col(key).alias("new_id")).distinct()
    mapping = parent.select(F.col(key).alias("old_id"), new_key.alias("new_id")).distinct()
    return mapping.join(existing, "new_id", "left_anti").select("old_id", "new_id")


def rekey(table: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """``table`` with ``column`` replaced through ``mapping``; unmapped values stay."""
    m = mapping.withColumnRenamed("old_id", column)
    return table.join(m, column, "left").select(
        *[F.coalesce("new_id", F.col(column)).alias(column) if c == column else F.col(c) for c in table.columns])


def rekey_changes(table_name: str, table: DataFrame, column: str, row_key: list[str],
                  mapping: DataFrame) -> DataFrame:
    """(table_name, row_key, old_id, new_id) for every row whose ``column`` is remapped."""
    return (table.join(mapping.withColumnRenamed("old_id", column), column)
            .select(F.lit(table_name).alias("table_name"), key_text(row_key).alias("row_key"),
                    F.col(column).alias("old_id"), "new_id"))


def conflicts_with_existing(new: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is already held by ``existing`` (a key clash on insert)."""
    return new.join(existing.select(*key).distinct(), key, "left_semi")


class RuleViolation(ValueError):
    """Raised by ``require_no_failures`` when a batch breaks a rule."""


def require_no_failures(failures: DataFrame, what: str) -> None:
    """Strict mode: raise before anything is written if ``failures`` holds any row.

    Only the presence of one failing row reaches the driver, never the rows.
    """
    if not failures.isEmpty():
        raise RuleViolation(f"{what}: the batch breaks at least one rule")
