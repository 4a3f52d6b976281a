"""Folding cleaned inspection rows into one current profile per restaurant.

Every per-restaurant value is an order-independent aggregate: the newest row
is ``max(struct(inspection_date, grade_date, attributes...))`` because Spark
orders structs field by field with null lowest, and "first entry with a grade"
is the ``max`` of the history entries that have one. These aggregates combine
map-side, so a hot restaurant is reduced in every input task before the
shuffle and the result never depends on input order or partitioning.

The nested ``violations`` array is the one value as large as the
restaurant's row count, so it is not part of the fold: the exploded history
(``history_entries``) holds the same entries with their list positions,
computed without gathering a restaurant's rows into one task, and
``nest_history`` builds the array only where an output asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateview.operators.cleaning import recency_key
from plateview.operators.ranking import ordinal_positions
from plateview.schema import ATTRIBUTE_COLUMNS, HISTORY_FIELDS, PROFILE_COLUMNS
from plateview.session import broadcast_if_small, join_null_safe, shuffle_partitions


def history_entry(prefix: str = "") -> Column:
    """The nine-field history struct of a cleaned row."""
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in HISTORY_FIELDS])


def history_order() -> list[Column]:
    """Sort keys of list order: every entry field descending, null below any value."""
    return [F.col(f).desc_nulls_last() for f in HISTORY_FIELDS]


# History entries that are sorted together before a restaurant's array is put together.
RUN = 10_000

STATE_COLUMNS = ["_newest", "_graded", "_grade_dated", "_list"]


def fold_state(clean: DataFrame) -> DataFrame:
    """Per camis (null included), the mergeable aggregates profiles are made of.

    ``_newest`` is the newest row's (dates, attributes) struct, ``_graded`` and
    ``_grade_dated`` the first entries with a grade and with a grade date,
    ``_list`` the graded entry with the newest grade date, ``latest`` the first
    dated entry; with ``history_size`` these combine across batches
    (``merge_states``) exactly as over the union of the rows. Every one is a
    bounded value, so no restaurant's rows are ever gathered in one place.

    Spark sorts the rows of each task for these aggregates. They are dealt out by
    restaurant first, since one split of a well compressed file can hold more
    rows than fit a task's memory. By a hash of the id, so that Spark may still
    split the rows of a large restaurant and combine their aggregates afterwards.
    """
    clean = clean.withColumn("_place", F.hash("camis")).hint("rebalance", F.col("_place"))
    entry = history_entry()
    newest_key = F.struct("inspection_date", "grade_date", *ATTRIBUTE_COLUMNS)
    graded = F.col("grade").isNotNull()
    return clean.groupBy("camis").agg(
        F.max(newest_key).alias("_newest"),
        F.max(F.when(graded, entry)).alias("_graded"),
        F.max(F.when(F.col("grade_date").isNotNull(), entry)).alias("_grade_dated"),
        F.max(F.when(graded, F.struct(F.col("grade_date").alias("d"), entry.alias("e")))).alias(
            "_list"
        ),
        F.max(F.when(F.col("inspection_date").isNotNull(), entry)).alias("latest"),
        F.count(F.lit(1)).cast("int").alias("history_size"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Combine several state rows per camis into one, as if folded from all their rows."""
    return states.groupBy("camis").agg(
        *[F.max(c).alias(c) for c in [*STATE_COLUMNS, "latest"]],
        F.sum("history_size").cast("int").alias("history_size"),
    )


SCALAR_COLUMNS = [c for c in PROFILE_COLUMNS if c != "violations"]


def finalize_state(state: DataFrame) -> DataFrame:
    """Profile scalars plus ``list_grade``, ``latest``, ``history_size`` and the state."""
    attrs = {c: F.col(f"_newest.{c}") for c in ATTRIBUTE_COLUMNS}
    attrs["grade"] = F.col("_graded.grade")
    attrs["grade_date"] = F.col("_grade_dated.grade_date")
    return state.select(
        *[(attrs[c] if c in attrs else F.col(c)).alias(c) for c in SCALAR_COLUMNS],
        F.col("_list.e.grade").alias("list_grade"),
        "latest",
        "history_size",
        *STATE_COLUMNS,
    )


def fold_profiles(clean: DataFrame) -> DataFrame:
    """One row per camis (null included) with the profile scalars and derived values.

    Columns: the profile without its history (``SCALAR_COLUMNS``) plus
    ``list_grade`` (grade of the graded entry with the newest grade date),
    ``latest`` (the entry of the most recent dated inspection, or null),
    ``history_size`` and the merge state.
    """
    return finalize_state(fold_state(clean))


def nest_history(profiles: DataFrame, history: DataFrame, entry=None, out: str = "violations"):
    """Attach to each profile its history entries as one array in list order.

    ``history`` holds camis, pos and the entry fields of the same restaurants; ``entry``
    maps a history row to the array element (default: the nine-field entry). The array
    of a restaurant is one value, so it ends up in one task: restrict both inputs to the
    restaurants wanted before nesting, and store them first if they are costly to compute,
    since both are read more than once.

    Restaurants with more than ``RUN`` entries are put together apart from all others:
    first each run of ``RUN`` positions, in as many tasks as there are shuffle partitions,
    then the runs. So no task holds more than a few runs before the last one, and that one
    has few restaurants, which Spark then gathers without writing half-made arrays. Their
    ids, at most one for every ``RUN`` rows, are looked up first.
    """
    element = entry if entry is not None else history_entry()
    numbered = history.select("camis", F.struct(F.col("pos").alias("p"), element.alias("e")).alias("_part"))
    in_order = F.transform(F.sort_array(F.collect_list("_part")), lambda x: x["e"])
    ids = [r["camis"] for r in history.where(F.col("pos") > RUN).select("camis").distinct().collect()]
    if not ids:
        return _gather(profiles, numbered, in_order, out)

    known = F.col("camis").isin([i for i in ids if i is not None])
    long = F.when(F.col("camis").isNull(), F.lit(None in ids)).otherwise(known)
    run = F.floor((F.col("_part.p") - 1) / RUN)
    dealt = numbered.where(long).withColumn("p", run).repartition(shuffle_partitions(history.sparkSession), "camis", "p")
    runs = dealt.groupBy("camis", "p").agg(in_order.alias("e")).select("camis", F.struct("p", "e").alias("_part"))
    short = _gather(profiles.where(~long), numbered.where(~long), in_order, out)
    return short.unionByName(_gather(profiles.where(long), runs, F.flatten(in_order), out))


def _gather(profiles: DataFrame, parts: DataFrame, whole: Column, out: str) -> DataFrame:
    """Each profile with the aggregate ``whole`` of its parts, null without any; both are grouped in one shuffle."""
    values = [c for c in profiles.columns if c != "camis"]
    both = profiles.select("camis", F.struct(*values).alias("_values")).unionByName(parts, allowMissingColumns=True)
    profile = F.first("_values", ignorenulls=True)
    return both.groupBy("camis").agg(
        *[profile[c].alias(c) for c in values], F.when(F.count("_part") > 0, whole).alias(out)
    ).select(*profiles.columns, out)


def build_profiles(clean: DataFrame) -> DataFrame:
    """Profiles with exactly the public columns: attributes, grade, grade date, history."""
    return nest_history(fold_profiles(clean), history_entries(clean)).select(*PROFILE_COLUMNS)


def history_entries(clean: DataFrame) -> DataFrame:
    """One row per cleaned row: camis, its list position ``pos`` and the nine entry fields.

    Positions follow list order (every field descending, null lowest); copies
    get consecutive ones. Rows are numbered within their inspection date and
    then moved back by the number of rows with later dates, so a restaurant with
    a large share of all rows is spread over as many tasks as it has dates.
    """
    # Keys without nulls, so that the numbering and the join share one shuffle.
    keys = {"_no_id": F.col("camis").isNull(), "_id": F.coalesce("camis", F.lit(0)),
            "_day": F.coalesce(F.unix_date("inspection_date"), F.lit(-(1 << 31)))}
    rows = clean.select("camis", *HISTORY_FIELDS).withColumns(keys)
    per_day = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    later = Window.partitionBy("_no_id", "_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_later", F.coalesce(F.sum("_rows").over(later), F.lit(0))).drop("_rows")
    within = Window.partitionBy(*keys).orderBy(*history_order()[1:])
    numbered = rows.withColumn("_number", F.row_number().over(within)).join(offsets, list(keys))
    return numbered.select("camis", (F.col("_number") + F.col("_later")).cast("int").alias("pos"), *HISTORY_FIELDS)


def latest_attributes(profiles: DataFrame) -> DataFrame:
    """The ten attributes each profile takes from its newest row."""
    return profiles.select("camis", *ATTRIBUTE_COLUMNS)


def latest_known_grade(profiles: DataFrame) -> DataFrame:
    """Each profile's latest known grade and grade date."""
    return profiles.select("camis", "grade", "grade_date")


def collect_history(nested: DataFrame) -> DataFrame:
    """Each nested profile's history and its length."""
    return nested.select(
        "camis", F.size("violations").cast("int").alias("history_size"), "violations"
    )


def list_grade(profiles: DataFrame) -> DataFrame:
    """The grade the list shows next to the profile grade the filters use."""
    return profiles.select("camis", "grade", F.coalesce("list_grade", "grade").alias("list_grade"))


def latest_inspection(profiles: DataFrame) -> DataFrame:
    """The fields of each profile's latest dated entry, prefixed latest_."""
    return profiles.select(
        "camis", *[F.col(f"latest.{f}").alias(f"latest_{f}") for f in HISTORY_FIELDS]
    )


def overlay_columns() -> dict[str, Column]:
    """The profile values the detail page shows once the latest inspection is overlaid."""
    return {
        "grade": F.coalesce(F.col("latest.grade"), F.col("grade")),
        "grade_date": F.coalesce(F.col("latest.grade_date"), F.col("grade_date")),
        "inspection_date": F.col("latest.inspection_date"),
        "inspection_type": F.col("latest.inspection_type"),
        "action": F.col("latest.action"),
        "score": F.col("latest.score"),
        "critical_flag": F.col("latest.critical_flag"),
    }


def overlay_latest_inspection(profiles: DataFrame) -> DataFrame:
    """Each profile's values with the latest inspection overlaid."""
    cols = overlay_columns()
    return profiles.select("camis", *[v.alias(k) for k, v in cols.items()])


def recency_order(clean: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Cleaned rows newest first, with the dense rank of their (inspection, grade) date pair.

    The distinct date pairs are ranked with ``ordinal_positions`` and joined
    back. Within a rank rows are sorted by ``camis``, so a date pair that many rows
    share is spread over several sort tasks. The pairs are bounded by the calendar, far fewer than rows, so they are
    broadcast once counted; the rows are never shuffled by a hot pair (such as
    the placeholder date of restaurants not yet inspected).
    """
    pairs = clean.select("inspection_date", "grade_date").distinct()
    ranked = ordinal_positions(pairs, [], recency_key(), out="recency_rank",
                               num_partitions=num_partitions)
    rows = clean.select("camis", "inspection_date", "grade_date")
    joined = join_null_safe(rows, broadcast_if_small(ranked), ["inspection_date", "grade_date"])
    return joined.select(
        "camis", "inspection_date", "grade_date",
        F.col("recency_rank").cast("long").alias("recency_rank"),
    ).orderBy("recency_rank", "camis")


def explode_history(history: DataFrame) -> DataFrame:
    """One row per history entry: camis, 1-based list position and the nine fields."""
    return history.select("camis", "pos", *HISTORY_FIELDS)


def explode_profile_history(profiles: DataFrame) -> DataFrame:
    """The same rows taken from the nested array of each profile; an empty history
    gives one row with null position and fields."""
    e = profiles.select("camis", F.posexplode_outer("violations").alias("_p", "_e"))
    return e.select(
        "camis",
        F.when(F.col("_e").isNotNull(), F.col("_p") + 1).cast("int").alias("pos"),
        *[F.col(f"_e.{f}").alias(f) for f in HISTORY_FIELDS],
    )
