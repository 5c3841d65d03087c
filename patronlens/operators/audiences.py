"""Select customer audiences by segment, spend and category interest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.categories import contains_any
from patronlens.operators.joins import join_lookup
from patronlens.operators.rfm import segment_snapshot
from patronlens.schema import CATEGORIES, CUSTOMER_KEY


@dataclass(frozen=True)
class Audience:
    """Customers in one of ``segments`` who match a category keyword and spent more than ``min_spend``, if set."""

    name: str
    segments: tuple[str, ...]
    category_words: tuple[str, ...]
    min_spend: float | None = None

    def wants_customer(self) -> Column:
        in_segment = F.col("segment").isin(*self.segments)
        return (
            in_segment
            if self.min_spend is None
            else in_segment & (F.col("monetary") > self.min_spend)
        )

    def wants_categories(self) -> Column:
        return contains_any(F.col(CATEGORIES), self.category_words)

    def keys_in(self, scored_df: DataFrame) -> DataFrame:
        """Return the same keys as :func:`select_audience_keys`, from a table that already has the category text."""
        return scored_df.filter(self.wants_customer() & self.wants_categories()).select(
            CUSTOMER_KEY
        )


# The two default audiences. The category keywords mean women (KADIN), men (ERKEK) and children (COCUK).
NEW_BRAND = Audience(
    "new_brand", ("champions", "loyal_customers"), ("KADIN",), min_spend=250
)
DISCOUNT = Audience(
    "discount", ("cant_loose", "hibernating", "new_customers"), ("ERKEK", "COCUK")
)
DEFAULT_AUDIENCES = (NEW_BRAND, DISCOUNT)


def select_audience_keys(
    customers: DataFrame, snapshot: DataFrame, audience: Audience
) -> DataFrame:
    """Return the key of each snapshot row whose customer and category text both match. Keys are not deduplicated."""
    matched_keys = snapshot.filter(audience.wants_categories()).select(CUSTOMER_KEY)
    return join_lookup(
        matched_keys,
        customers.filter(audience.wants_customer()).select(CUSTOMER_KEY),
        [CUSTOMER_KEY],
        "semi",
    )


def segment_with_membership(
    snapshot: DataFrame, audiences: Sequence[Audience] = DEFAULT_AUDIENCES
) -> DataFrame:
    """Segment a snapshot and add an ``in_<name>`` membership flag for each audience, without a join."""
    interest_aggs = [
        F.bool_or(audience.wants_categories()).alias(f"in_{audience.name}")
        for audience in audiences
    ]
    membership_flags = {
        f"in_{audience.name}": F.col(f"in_{audience.name}")
        & audience.wants_customer().eqNullSafe(True)
        for audience in audiences
    }
    return segment_snapshot(snapshot, extras=interest_aggs).withColumns(
        membership_flags
    )


def audience_delta(
    previous_df: DataFrame,
    current_df: DataFrame,
    audiences: Sequence[Audience] = DEFAULT_AUDIENCES,
) -> DataFrame:
    """Diff two :func:`segment_with_membership` tables and return the keys to add to or remove from each audience."""
    audience_names = F.array(
        *(F.when(F.col(f"in_{audience.name}"), audience.name) for audience in audiences)
    )

    def explode_memberships(customers: DataFrame, sign: int) -> DataFrame:
        exploded = customers.select(
            F.explode(audience_names).alias("audience"),
            CUSTOMER_KEY,
            F.lit(sign).alias("sign"),
        )
        return exploded.filter("audience is not null")

    return (
        explode_memberships(previous_df, -1)
        .unionByName(explode_memberships(current_df, 1))
        .groupBy("audience", CUSTOMER_KEY)
        .agg(F.sum("sign").alias("change"))
        .filter("change != 0")
        .selectExpr(
            "audience", CUSTOMER_KEY, "if(change > 0, 'add', 'remove') as delta"
        )
    )
