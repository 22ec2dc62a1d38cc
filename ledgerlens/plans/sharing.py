"""Profiles and facts for analysts who must not learn who a customer is.

Every number that could lead back to a person is replaced by a pseudonym made with a
secret.  The secret is read from a file within the query, so that neither query plans
nor event logs show it.  Equal numbers keep equal pseudonyms for as long as the file
stays the same, so the shared tables can still be joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import storage_root
from ledgerlens.sources.publishing import Build

KINDS = {"customer_key": "customer_id", "account_key": "product_id", "transaction_key": "transaction_pk", "contact_key": "interaction_pk"}
TRANSACTION_FIGURES = ("transaction_date_pk", "transaction_time_pk", "transaction_amount", "closing_balance", "transaction_ts")
CONTACT_FIGURES = ("interaction_date_pk", "interaction_type", "interaction_count")


class Pseudonyms:
    """Pseudonyms made with the text in ``secret_file``."""

    def __init__(self, spark: SparkSession, secret_file: str):
        text = F.regexp_replace("value", r"^\s+|\s+$", "").alias("secret")
        found = spark.read.text(secret_file, wholetext=True).select(text).where(F.length("secret") >= 16)
        if found.count() != 1:
            raise ValueError("the secret must be one file with at least 16 characters")
        self.secret = found.agg(F.max("secret")).scalar()

    def of(self, name: str) -> Column:
        """The pseudonym column ``name``; null where its number is."""
        kind = KINDS[name]
        inner = F.sha2(F.concat(self.secret, F.lit(f"|{kind}|"), F.col(kind).cast("string")), 256)
        return F.sha2(F.concat(self.secret, inner), 256).alias(name)


def shared_profiles(profiles: DataFrame, names: Pseudonyms, fewest: int = 5) -> DataFrame:
    """Profiles without names, contact details or exact dates.

    Decade of birth and gender are both left out where fewer than ``fewest``
    customers share them.
    """
    decade = (F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("birth_decade")
    figures = ("is_active90", "txn_count_90d", "products_held_count", "product_types_held")
    rows = profiles.select(names.of("customer_key"), decade, "gender", *figures)
    common = rows.groupBy("birth_decade", "gender").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= fewest)
    common = common.select(F.col("birth_decade").alias("_decade"), F.col("gender").alias("_gender"))
    same = F.col("birth_decade").eqNullSafe(F.col("_decade")) & F.col("gender").eqNullSafe(F.col("_gender"))
    # Without a match both are null.
    return rows.join(common, same, "left").select("customer_key", F.col("_decade").alias("birth_decade"), F.col("_gender").alias("gender"), *figures)


def share_without_personal_data(wh, profiles: DataFrame, secret_file: str) -> DataFrame:
    """Publish profiles, transactions and contacts in the layer ``shared``; returns the profiles."""
    names = Pseudonyms(wh.spark, secret_file)
    build = Build(wh.spark, f"{storage_root(wh.spark)}/ledgerlens/published")
    shared = build.write(shared_profiles(profiles, names), "shared", "customer_profiles")
    keys = [names.of(k) for k in ("transaction_key", "customer_key", "account_key")]
    build.write(wh.fact_transactions.select(*keys, *TRANSACTION_FIGURES), "shared", "transactions")
    keys = [names.of(k) for k in ("contact_key", "customer_key")]
    build.write(wh.fact_interactions.select(*keys, *CONTACT_FIGURES), "shared", "contacts")
    build.publish()
    return shared
