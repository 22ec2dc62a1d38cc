"""How the product portfolio changes from extract to extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents
from ledgerlens.functions.text import trimmed_lower


def product_portfolio_movement(enrollments: DataFrame) -> DataFrame:
    """Holdings opened, closed and retyped per product type since the extract before.

    A holding is a product of a customer.  It counts once per extract, with its
    smallest type and its greatest limit.  For each type and extract,
    opening_count + opened + moved_in - closed - moved_out = closing_count.
    """
    dates = enrollments.select("extract_date").distinct()
    in_order = Window.orderBy("extract_date")  # one row per extract
    dates = dates.select("extract_date", F.lag("extract_date").over(in_order).alias("_last"), F.lead("extract_date").over(in_order).alias("_next"))
    # Each listing closes its own period, if one precedes it, and opens the next.
    own = F.when(F.col("_last").isNotNull(), F.struct(F.col("extract_date").alias("at"), F.lit(False).alias("opens")))
    following = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("at"), F.lit(True).alias("opens")))
    listed = enrollments.join(dates, "extract_date").select(
        "product_id",
        "customer_id",
        F.nullif(trimmed_lower("product_type"), F.lit("")).alias("_type"),
        cents("limit").alias("_limit"),
        F.inline(F.array_compact(F.array(own, following))),
    )

    def state(opens: bool) -> Column:
        """Type and limit of a holding at one end of the period; null if it is not listed there."""
        there = F.col("opens") == opens
        kind = F.coalesce(F.min(F.when(there, F.col("_type"))), F.lit("unknown"))
        most = F.coalesce(F.max(F.when(there, F.col("_limit"))), F.lit(0).cast("decimal(18,2)"))
        return F.when(F.count_if(there) > 0, F.struct(kind.alias("kind"), most.alias("most")))

    held = listed.groupBy("at", "product_id", "customer_id").agg(state(True).alias("before"), state(False).alias("after"))
    # One row for each type that a holding had at either end.
    kinds = F.array_distinct(F.array_compact(F.array("before.kind", "after.kind")))
    held = held.select("at", "before", "after", F.explode(kinds).alias("product_type"))
    was = F.col("before.kind").eqNullSafe(F.col("product_type"))
    now = F.col("after.kind").eqNullSafe(F.col("product_type"))

    def limits(there: Column, end: str) -> Column:
        return F.sum(F.when(there, F.col(f"{end}.most")).otherwise(0)).cast("decimal(28,2)")

    return held.groupBy(F.col("at").alias("extract_date"), "product_type").agg(
        F.count_if(was).alias("opening_count"),
        F.count_if(now & F.col("before").isNull()).alias("opened"),
        F.count_if(was & F.col("after").isNull()).alias("closed"),
        F.count_if(now & ~was & F.col("before").isNotNull()).alias("moved_in"),
        F.count_if(was & ~now & F.col("after").isNotNull()).alias("moved_out"),
        F.count_if(now).alias("closing_count"),
        limits(was, "before").alias("opening_limit"),
        limits(now, "after").alias("closing_limit"),
    )
