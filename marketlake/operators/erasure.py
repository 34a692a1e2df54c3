"""Erase the personal data of people who have long been inactive.

Orders stay as they are, so sales figures do not change.  What is erased: who an
account belongs to and where they live, who looked at what in the shop, and what
people wrote in reviews.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import shared_folder

PERSON = "customer_unique_id"
CUTOFF = date(2022, 1, 1)
EXPIRED = "_expired"


def replacements() -> dict[str, dict[str, Column]]:
    """Per table, what takes the place of each erased column's value.  Accounts of
    one person can no longer be told to belong together."""
    nothing = F.lit(None)
    return {
        "customers": {PERSON: F.col("customer_id"), "customer_zip_code_prefix": nothing, "customer_city": nothing},
        "order_reviews": {"review_comment_title": nothing, "review_comment_message": nothing},
        "site_events": {PERSON: nothing},
    }


def active_people(customers: DataFrame, order_headers: DataFrame, site_events: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """People with an event, or an order of one of their accounts, since ``cutoff``."""
    # Order dates are text as exported; their order by code point is that of time.
    accounts = order_headers.where(F.col("order_purchase_timestamp") >= cutoff.isoformat()).select("customer_id")
    buyers = customers.join(accounts, "customer_id", "left_semi").select(PERSON)
    visitors = site_events.where(F.col("happened_at") >= F.lit(cutoff).cast("timestamp_ntz")).select(PERSON)
    return buyers.union(visitors).where(F.col(PERSON).isNotNull()).distinct()


def mark_expired(
    customers: DataFrame, order_headers: DataFrame, order_reviews: DataFrame, site_events: DataFrame, cutoff: date = CUTOFF
) -> dict[str, DataFrame]:
    """The three tables with personal data, all rows kept, each with a column that
    says whether the row's data have to go.  A review's go when its order leads to
    people, and to inactive ones only."""
    shared_folder(customers.sparkSession)
    active = active_people(customers, order_headers, site_events, cutoff).withColumn("_active", F.lit(True)).checkpoint()

    def marked(df: DataFrame) -> DataFrame:
        expired = F.col(PERSON).isNotNull() & F.col("_active").isNull()
        return df.join(active, PERSON, "left").select(*[df[c] for c in df.columns], expired.alias(EXPIRED))

    owners = marked(customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON).distinct())
    orders = (
        order_headers.select("order_id", "customer_id")
        .distinct()
        .join(owners, "customer_id")
        .groupBy("order_id")
        .agg(F.bool_and(EXPIRED).alias(EXPIRED))
    )
    reviews = order_reviews.join(orders, "order_id", "left").select(
        *[order_reviews[c] for c in order_reviews.columns], F.coalesce(EXPIRED, F.lit(False)).alias(EXPIRED)
    )
    return {"customers": marked(customers), "order_reviews": reviews, "site_events": marked(site_events)}


def erased(marked: DataFrame, new_values: dict[str, Column]) -> DataFrame:
    """The table as it is to be stored: marked rows with their new values."""
    kinds = dict(marked.dtypes)
    return marked.select(
        *[
            F.when(F.col(EXPIRED), new_values[c].cast(kinds[c])).otherwise(F.col(c)).alias(c) if c in new_values else F.col(c)
            for c in marked.columns
            if c != EXPIRED
        ]
    )


def erasure_counts(marked: DataFrame, new_values: dict[str, Column], table: str) -> DataFrame:
    """Per erased column: the table's rows and those whose value changed."""
    kinds = dict(marked.dtypes)
    changed = [F.count_if(F.col(EXPIRED) & ~F.col(c).eqNullSafe(value.cast(kinds[c]))) for c, value in new_values.items()]
    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), n.alias("erased")) for c, n in zip(new_values, changed)])
    found = marked.agg(F.count(F.lit(1)).alias("rows"), counts.alias("counts")).select("rows", F.inline("counts"))
    return found.select(F.lit(table).alias("table_name"), "column_name", "rows", "erased")
