"""Backfill: decide every stored transaction against that user's earlier rows only.

For a row t of user u (time T = t.seq) the profile is the user's valid rows
with a smaller seq.  A user with up to ``BUSY_USER_ROWS`` rows is dealt to one
task, which finds running totals and ranks without another shuffle.  One user
may own a large share of all rows, though, so nothing windows over a busier one:

* Running totals (purchases and amount sum before T; occurrences of t's
  category and vendor up to T) are computed per time bucket of the user and
  offset by the totals of the user's earlier buckets.  Per-bucket aggregates
  are small, and each window task holds one user's rows of one bucket.

* Ranks at time T.  Let k be the number of earlier rows of t's category c and
  f the seq of c's first row.  Another category c' ranks ahead of c at T when
  it has more than k earlier rows, or exactly k and an earlier first row.  With
  occ_j(c') the seq of the j-th row of c', that is
      occ_k(c') < T and first(c') < f,   or   occ_{k+1}(c') < T and first(c') >= f.
  So the rank is 1 + the number of categories at occurrence level k for which
  this holds.  Rows meet by (user, level); a group holds about one row per
  distinct category of that user, however many rows the user has.  Vendors work
  the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.functions.amounts import amount_value
from swipecheck.operators.history import current_rows, request_error
from swipecheck.operators.scoring import DEFAULT_RULES, ScoringRules, raw_score
from swipecheck.schemas import TOTAL_TYPE
from swipecheck.session import materialize

HOUR_MICROS = 3_600_000_000

# Users with more rows than this are split over tasks by time bucket.
BUSY_USER_ROWS = 10_000

# What is ranked, by the prefix of its columns.
VALUES = {"cat": "transaction_type", "ven": "vendor"}


def hour_bucket(created_at: str = "created_at", hours: int = 1) -> Column:
    """Time bucket of ``hours`` hours of ``created_at`` (rows sort by seq as by created_at).

    Narrower buckets split a very active user over more window tasks; wider
    ones keep the per-bucket context table smaller.
    """
    return F.floor(F.unix_micros(F.col(created_at)) / F.lit(HOUR_MICROS * hours))


def _occurrence_context(cells: DataFrame, value: str, prefix: str) -> DataFrame:
    """Per (user, bucket): map value -> (rows of that value in earlier buckets, first seq)."""
    per = cells.groupBy("user_id", value, "b").agg(F.sum("n").alias("n"), F.min("f").alias("f"))
    w = Window.partitionBy("user_id", value).orderBy("b")
    per = per.withColumn(
        "off", F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("first", F.min("f").over(Window.partitionBy("user_id", value)))
    return per.groupBy("user_id", "b").agg(
        F.map_from_entries(F.collect_list(F.struct(value, F.struct("off", "first")))).alias(prefix + "_map")
    )


def _earlier_buckets(rows: DataFrame) -> DataFrame:
    """Per (user, bucket): totals of the user's earlier buckets, and the context of its categories and vendors."""
    cells = materialize(
        rows.groupBy("user_id", "b", "transaction_type", "vendor").agg(
            F.count(F.lit(1)).alias("n"), F.sum("a").alias("s"), F.min("seq").alias("f")
        ),
        "backfill-cells",
    )
    wb = Window.partitionBy("user_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        cells.groupBy("user_id", "b")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .select(
            "user_id",
            "b",
            F.coalesce(F.sum("n").over(wb), F.lit(0)).alias("off_n"),
            F.coalesce(F.sum("s").over(wb), F.lit(0)).alias("off_s"),
        )
    )
    return totals.join(_occurrence_context(cells, "transaction_type", "cat"), ["user_id", "b"]).join(
        _occurrence_context(cells, "vendor", "ven"), ["user_id", "b"]
    )


def _placed(rows: DataFrame, within: list[str]) -> DataFrame:
    """Add what came before each row within its group: rows, amounts, and rows of its category and of its vendor.

    ``{prefix}_prev`` is the seq of the value's row before this one, ``{prefix}_last`` tells that none follows.
    """
    before = Window.partitionBy(*within).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    places = {
        "n_before": F.count(F.lit(1)).over(before),
        "s_before": F.coalesce(F.sum("a").over(before), F.lit(0)).cast(TOTAL_TYPE),
    }
    for prefix, value in VALUES.items():
        w = Window.partitionBy(*within, value).orderBy("seq")
        places |= {
            f"{prefix}_occ": F.row_number().over(w).cast("bigint"),
            f"{prefix}_first": F.min("seq").over(w),
            f"{prefix}_prev": F.lag("seq").over(w),
            f"{prefix}_last": F.lead("seq").over(w).isNull(),
        }
    return rows.withColumns(places)


def _placed_by_bucket(rows: DataFrame) -> DataFrame:
    """The same within all rows of a user, found per time bucket and offset by the earlier ones."""
    placed = _placed(rows, ["user_id", "b"]).join(_earlier_buckets(rows), ["user_id", "b"])
    moved = {
        "n_before": F.col("off_n") + F.col("n_before"),
        "s_before": (F.col("off_s") + F.col("s_before")).cast(TOTAL_TYPE),
    }
    for prefix, value in VALUES.items():
        context = F.col(f"{prefix}_map")[F.col(value)]
        moved |= {f"{prefix}_occ": context["off"] + F.col(f"{prefix}_occ"), f"{prefix}_first": context["first"]}
    return placed.withColumns(moved).drop("off_n", "off_s", *[f"{prefix}_map" for prefix in VALUES])


def _rank_at_time(placed: DataFrame, prefix: str) -> DataFrame:
    """Add ``{prefix}_rank``: the value's rank among the user's values just before the row.

    At level k a row meets the k-th and (k+1)-th rows of the user's other values.  It brings its own value's pair along, so
    only a value's last row has to appear a second time, at the next level.
    """
    occ, seq, first = F.col(f"{prefix}_occ"), F.col("seq"), F.col(f"{prefix}_first")
    own = F.struct((occ - 1).alias("k"), F.col(f"{prefix}_prev").alias("kth"), seq.alias("next"))
    last = F.struct(occ.alias("k"), seq.alias("kth"), F.lit(None).cast("bigint").alias("next"))
    pairs = F.when(F.col(f"{prefix}_last"), F.array(own, last)).otherwise(F.array(own))
    levels = placed.withColumn("_pair", F.explode(pairs)).withColumn("_k", F.col("_pair.k"))
    seen = F.col("_k") >= 1
    pair = F.when(seen, F.struct("_pair.kth", "_pair.next", first.alias("first")))
    met = levels.withColumn("_met", F.collect_list(pair).over(Window.partitionBy("user_id", "_k")))
    ahead = F.filter("_met", lambda e: F.when(e["first"] < first, e["kth"] < seq).otherwise(e["next"] < seq))
    ranked = met.withColumn(f"{prefix}_rank", F.when(seen, F.size(ahead) + 1).cast("int")).where("_pair.next is not null")
    return ranked.drop("_pair", "_k", "_met", *[f"{prefix}_{c}" for c in ("occ", "first", "prev", "last")])


def decide_point_in_time(
    history: DataFrame, rules: ScoringRules = DEFAULT_RULES, bucket: Column | None = None, digits: int | None = 6,
    keep: Sequence[str] = (), busy_rows: int = BUSY_USER_ROWS,
) -> DataFrame:
    """Decide each current transaction against only the same user's earlier valid rows.

    Returns transaction_id, user_id, seq, score, approval_status, error, and the
    columns of ``history`` named in ``keep``.  Rows missing a needed field or
    with a bad amount get an error, no decision, and never enter anyone's
    history.  The stored approval status is ignored.
    Scores are rounded to ``digits`` decimals, or left as they are with None.

    ``created_at`` must rise with ``seq``: users with more than ``busy_rows`` rows are cut into buckets by time, which are
    ordered by seq inside.
    """
    bucket = bucket if bucket is not None else hour_bucket()
    cur = current_rows(
        history.select("transaction_id", "user_id", "transaction_type", "vendor", "amount", "seq", "created_at", *keep)
    )
    # Cut lineage where a result feeds several branches, so the history is
    # read and de-duplicated once; the tables live in shared storage.
    rows = materialize(
        cur.select(
            "transaction_id",
            "user_id",
            "transaction_type",
            "vendor",
            "amount",
            "seq",
            amount_value("amount").alias("a"),
            bucket.alias("b"),
            request_error().alias("error"),
            *keep,
        ),
        "backfill-rows",
    )
    good = rows.where(F.col("error").isNull()).drop("error")

    # Stored, so that Spark knows how small the table is when it plans the joins with it.
    busy = materialize(
        good.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_rows).select("user_id"), "backfill-busy-users"
    )
    placed = [_placed(good.join(busy, "user_id", "left_anti"), ["user_id"])]
    if not busy.isEmpty():
        placed.append(_placed_by_bucket(good.join(busy, "user_id", "left_semi")))
    ranked = reduce(DataFrame.unionByName, [_rank_at_time(_rank_at_time(p, "cat"), "ven") for p in placed])
    raw = raw_score(F.col("amount"), F.col("n_before"), F.col("s_before"), F.col("cat_rank"), F.col("ven_rank"), rules)
    decided = ranked.select(
        "transaction_id",
        "user_id",
        "seq",
        (raw if digits is None else F.round(raw, digits)).alias("score"),
        F.when(raw >= rules.threshold, "APPROVED").otherwise("REJECTED").alias("approval_status"),
        F.lit(None).cast("string").alias("error"),
        *keep,
    )
    failed = rows.where(F.col("error").isNotNull()).select(
        "transaction_id",
        "user_id",
        "seq",
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("approval_status"),
        "error",
        *keep,
    )
    return decided.unionByName(failed)
