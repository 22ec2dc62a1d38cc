"""Facts: transactions, product enrollments and interactions.

Date and time-of-day keys are computed by expression - the same values a
lookup into the generated calendars gives - so the facts need no join with
them at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_key, midnight, split_timestamp, to_second
from ledgerlens.functions.keys import event_key, second_of_day_key
from ledgerlens.operators.asof import as_of_join
from ledgerlens.operators.sequence import keep_first
from ledgerlens.session import stored

FACT_TRANSACTION_COLUMNS = (
    "transaction_pk",
    "transaction_date_pk",
    "transaction_time_pk",
    "transaction_id",
    "customer_id",
    "product_id",
    "transaction_amount",
    "closing_balance",
    "transaction_ts",
)


def distinct_transactions(stg_with_arrival: DataFrame) -> DataFrame:
    """One staged row per transaction key: the copy that landed first.

    Copies are ranked by ``landed_at`` then ``source_file``.  Status is kept
    for the reports that need it.  Rows are grouped by the numbers that the key is
    made of, which take a fraction of its room, and get their key afterwards.
    """
    cols = [
        "landed_at",
        "source_file",
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_amount",
        "closing_balance",
        "transaction_ts",
        "status",
    ]
    rows = stg_with_arrival.select(*cols, to_second("transaction_ts").alias("_second"))
    first = keep_first(rows, ["transaction_id", "_second"], ["landed_at", "source_file"])
    return first.select(event_key("transaction_id", "transaction_ts").alias("transaction_pk"), *cols)


def fact_transactions(distinct_txns: DataFrame) -> DataFrame:
    """Transaction fact with date and time keys and second-precision time."""
    ts = F.col("transaction_ts")
    return distinct_txns.select(
        "transaction_pk",
        date_key(F.to_date(ts)).alias("transaction_date_pk"),
        second_of_day_key(ts).alias("transaction_time_pk"),
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_amount",
        "closing_balance",
        to_second(ts).alias("transaction_ts"),
    )


def clustered_fact_transactions(stg_with_arrival: DataFrame) -> DataFrame:
    """The transaction fact in order of date and key, each task with a narrow range of dates.

    Rows move once, before they get their text keys: all copies of a transaction go to
    the task that writes it, which takes the one that landed first.  The id comes second,
    so that a busy day is spread over several tasks.
    """
    numbers = ["transaction_id", "customer_id", "product_id", "transaction_amount", "closing_balance", "transaction_ts"]
    rows = stg_with_arrival.select("landed_at", "source_file", *numbers, F.to_date("transaction_ts").alias("_day"))
    placed = rows.repartitionByRange("_day", "transaction_id").withColumn("_second", to_second("transaction_ts"))
    first = keep_first(placed, ["_day", "transaction_id", "_second"], ["landed_at", "source_file"])
    keyed = first.withColumn("transaction_pk", event_key("transaction_id", "transaction_ts"))
    return fact_transactions(keyed).sortWithinPartitions("transaction_date_pk", "transaction_pk")


def duplicate_transaction_copies(stg_with_arrival: DataFrame) -> DataFrame:
    """Feed rows beyond the first copy of each transaction key (quarantine).

    Only keys with two or more rows are looked at further, and stored once.  What follows
    from the other columns is made for them alone.  Exact repeats are first collapsed with a
    count, so a key delivered many times shrinks to its distinct variants before the join;
    ``copies`` says how many feed rows each returned row stands for.
    """
    day, time_label = split_timestamp("transaction_ts")
    derived = {"transaction_pk": event_key("transaction_id", "transaction_ts"), "transaction_date": day, "transaction_time": time_label}
    cols = [c for c in stg_with_arrival.columns]
    numbers = [F.col("transaction_id").alias("_id"), to_second("transaction_ts").alias("_second")]
    repeated = stg_with_arrival.groupBy(*numbers).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    same = F.col("transaction_id").eqNullSafe(F.col("_id")) & to_second("transaction_ts").eqNullSafe(F.col("_second"))
    rows = stg_with_arrival.drop(*derived).join(repeated, same, "left_semi")
    rows = stored(rows.withColumns(derived).select(*cols), "repeated-transactions")
    variants = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    first = distinct_transactions(rows)
    kept = [c for c in first.columns if c != "transaction_pk"]
    chosen = first.select("transaction_pk", *[F.col(c).alias(f"_k_{c}") for c in kept])
    joined = variants.join(chosen, "transaction_pk", "left")
    # the chosen copy is recognised by every column, since copies can tie on
    # arrival time and file and still differ
    is_first = F.lit(True)
    for c in kept:
        is_first = is_first & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    copies = F.col("_n") - F.when(is_first, 1).otherwise(0)
    return joined.withColumn("copies", copies).where(F.col("copies") > 0).select(*cols, "copies")


def fact_interactions(stg_interactions: DataFrame) -> DataFrame:
    """Interaction fact: date key, customer, typed value and a count of one.

    The typed value is the interaction dimension's value for the same key,
    which is the staged type when it is not blank; since the key is unique the
    lookup reduces to that expression.
    """
    t = F.col("interaction_type")
    return stg_interactions.select(
        "interaction_pk",
        "interaction_id",
        date_key("interaction_date").alias("interaction_date_pk"),
        "customer_id",
        F.when(F.trim(t) != "", t).alias("interaction_type"),
        F.lit(1).cast("int").alias("interaction_count"),
    )


def interaction_events(raw_interactions: DataFrame) -> DataFrame:
    """The interaction fact without its key: the same rows (one per feed row)
    with id, date key, customer and typed value.

    Reports that count or date contacts read this projection, which fuses
    into the scan; numbering repeated ids is only paid for where the key is
    published.
    """
    t = F.lower("interaction_type")
    return raw_interactions.select(
        "interaction_id",
        date_key("interaction_date").alias("interaction_date_pk"),
        "customer_id",
        F.when(F.trim(t) != "", t).alias("interaction_type"),
        F.lit(1).cast("int").alias("interaction_count"),
    )


def latest_extract(stg: DataFrame, col: str = "extract_date") -> DataFrame:
    """Rows of the newest extract, selected with a scalar subquery in-plan."""
    return stg.where(F.col(col) == stg.agg(F.max(col)).scalar())


def fact_product_enrollments(stg_enrollments: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Enrollment fact from the latest extract with the version valid on the
    enrollment date and the credit limit as decimal(18,2)."""
    rows = latest_extract(stg_enrollments).select(
        "enrollment_pk", "product_id", "customer_id", "product_type", "enrollment_date", "credit_limit"
    ).distinct()
    versions = dim_product.select(
        F.col("enrollment_pk").alias("product_enrollment_pk"), "product_id", "valid_from", "valid_to"
    )
    joined = as_of_join(rows, versions, "product_id", midnight("enrollment_date"))
    return joined.select(
        date_key("enrollment_date").alias("enrollment_date_pk"),
        "product_enrollment_pk",
        "product_id",
        "customer_id",
        F.col("credit_limit").cast("decimal(18,2)").alias("credit_limit"),
    )


def fact_transactions_with_versions(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Each transaction with the customer and enrollment versions valid at its time."""
    customers = dim_customer.select(
        "customer_id", F.col("valid_from").alias("customer_valid_from"), "valid_from", "valid_to"
    )
    with_customer = as_of_join(
        fact.select("transaction_pk", "transaction_id", "customer_id", "product_id", "transaction_ts"),
        customers,
        "customer_id",
        "transaction_ts",
    ).drop("_v_key", "_v_from", "_v_to")
    products = dim_product.select(
        F.col("enrollment_pk").alias("product_enrollment_pk"), "product_id", "valid_from", "valid_to"
    )
    joined = as_of_join(with_customer, products, "product_id", "transaction_ts")
    return joined.select(
        "transaction_pk",
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_ts",
        "customer_valid_from",
        "product_enrollment_pk",
    )
