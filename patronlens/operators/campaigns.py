"""Compute audiences, contact lists, control groups, overlaps and results for planned campaigns."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts, nan_to_null
from patronlens.operators.joins import join_small
from patronlens.operators.orders import deduplicate_orders
from patronlens.operators.ranking import with_top_n_flag
from patronlens.operators.rfm import attach_categories, segment_snapshot
from patronlens.schema import CATEGORIES, CUSTOMER_KEY
from patronlens.sources.scratch import materialize

_ARMS = ("contact", "control")
_WORDS_PER_MASK = 63
_MAX_MASKED_WORDS = 2 * _WORDS_PER_MASK


def campaign_audiences(snapshot: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign and customer who meets its segment, minimum spend and category criteria."""
    criteria = campaigns.select(
        "campaign_id",
        F.explode(F.array_distinct("segments")).alias("segment"),
        nan_to_null("min_spend").alias("min_spend"),
        F.array_remove(F.split("category_words", r"\|"), "").alias("words"),
    )
    vocabulary_df = (
        criteria.select(F.explode("words")).distinct().limit(_MAX_MASKED_WORDS + 1)
    )
    words = sorted(word for (word,) in vocabulary_df.collect())
    if len(words) <= _MAX_MASKED_WORDS:
        matched_df = _match_interests_by_bitmask(snapshot, criteria, words)
    else:
        matched_df = _match_interests_by_text(snapshot, criteria)
    members = matched_df.filter("min_spend is null or monetary > min_spend")
    return members.select("campaign_id", CUSTOMER_KEY, "segment", "monetary")


def audience_overlap(audiences: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the campaign pairs that share customers, with the overlap size and whether their dates overlap.

    Customers are pre-aggregated by their set of campaigns, so pairs are generated once per distinct set. The
    number of pairs therefore depends on the campaign plan rather than on the customer count.
    """
    campaign_sets = (
        audiences.groupBy(CUSTOMER_KEY)
        .agg(F.sort_array(F.collect_list("campaign_id")).alias("ids"))
        .groupBy("ids")
        .agg(F.count("*").alias("customers"))
    )
    # Keep self-pairs, which give each campaign's audience size.
    pair_counts = materialize(
        campaign_sets.withColumn("campaign_a", F.explode("ids"))
        .withColumn("campaign_b", F.explode("ids"))
        .filter("campaign_a <= campaign_b")
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("customers").alias("n_shared"))
    )
    sizes = pair_counts.filter("campaign_a = campaign_b").selectExpr(
        "campaign_a as campaign_id", "n_shared as n"
    )
    campaign_details = sizes.join(campaigns, "campaign_id")
    pairs = pair_counts.filter("campaign_a < campaign_b")
    for side in ("a", "b"):
        side_details = campaign_details.selectExpr(
            f"campaign_id as campaign_{side}",
            f"n as n_{side}",
            f"starts_on as from_{side}",
            f"ends_on as to_{side}",
        )
        pairs = pairs.join(side_details, f"campaign_{side}")
    return pairs.selectExpr(
        "campaign_a",
        "campaign_b",
        "n_a",
        "n_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) as jaccard",
        "from_a <= to_b and from_b <= to_a as same_time",
    )


def contact_lists(
    audiences: DataFrame, campaigns: DataFrame, customer_cltv: DataFrame
) -> DataFrame:
    """Return the top ``contact_percent`` of each audience by CLTV, rounded up. Ties go to the smaller key.

    ``customer_cltv`` has one ``cltv`` per customer; a missing value defaults to 0.
    """
    budgets = campaigns.select("campaign_id", "contact_percent")
    members = materialize(
        join_small(audiences, budgets, ["campaign_id"])
        .join(customer_cltv, CUSTOMER_KEY, "left")
        .select(
            "campaign_id",
            "contact_percent",
            CUSTOMER_KEY,
            F.coalesce("cltv", F.lit(0.0)).alias("customer_cltv"),
        )
    )
    flagged_df = with_top_n_flag(
        members.withColumn("most_valuable_first", 0 - F.col("customer_cltv")),
        "chosen",
        "most_valuable_first",
        CUSTOMER_KEY,
        by=["campaign_id", "contact_percent"],
        how_many=F.expr("(n * contact_percent + 99) div 100"),
    )
    return flagged_df.filter("chosen").select(
        "campaign_id", CUSTOMER_KEY, "customer_cltv"
    )


def control_split(
    audiences: DataFrame, seed: int = 0, control_percent: int = 10
) -> DataFrame:
    """Assign a random sample, stratified by campaign and segment, to the ``control`` arm and the rest to ``contact``.

    Sampling hashes the seed, campaign and key, so it is deterministic and independent across campaigns. Fractional
    control sizes use stochastic rounding, so small segments are not under-represented.
    """
    strata = ["campaign_id", "segment"]
    salt = F.lit(seed).cast("long")
    control_size_x100 = F.col("n") * control_percent + F.pmod(
        F.xxhash64(salt, *strata), 100
    )
    flagged_df = with_top_n_flag(
        audiences.select(
            *strata,
            CUSTOMER_KEY,
            F.xxhash64(salt, "campaign_id", CUSTOMER_KEY).alias("draw"),
        ),
        "held_back",
        "draw",
        CUSTOMER_KEY,
        by=strata,
        how_many=F.floor(control_size_x100 / 100),
    )
    return flagged_df.selectExpr(
        "campaign_id",
        CUSTOMER_KEY,
        "segment",
        "if(held_back, 'control', 'contact') as arm",
    )


def campaign_results(
    audiences: DataFrame, campaigns: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate the orders placed by each campaign's audience during the campaign's date range."""
    results = (
        _join_member_responses(
            audiences.select(CUSTOMER_KEY, "campaign_id"), campaigns, orders
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("n_audience"),
            F.count("n_orders").alias("n_buyers"),
            F.sum("n_orders").alias("n_orders"),
            sum_amounts("revenue").alias("revenue"),
        )
    )
    all_results = (
        campaigns.select("campaign_id").join(results, "campaign_id", "left").fillna(0)
    )
    return all_results.withColumn(
        "response_rate", F.try_divide("n_buyers", "n_audience")
    )


def campaign_lift(
    assignments: DataFrame, campaigns: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each campaign's lift in response rate and mean revenue: the contact arm minus the control arm.

    Each lift includes its standard error, which is null if either arm has fewer than two customers.
    """

    def agg_for_arm(agg_expr: str, arm: str) -> Column:
        return F.expr(f"{agg_expr} filter (where arm = '{arm}')")

    def build_lift_columns(name: str, outcome: str) -> list[Column]:
        contact, control = (agg_for_arm(f"avg({outcome})", arm) for arm in _ARMS)
        variance = sum(
            F.try_divide(
                agg_for_arm(f"var_samp({outcome})", arm), agg_for_arm("count(*)", arm)
            )
            for arm in _ARMS
        )
        return [
            control.alias(f"control_{name}"),
            (contact - control).alias(f"{name}_lift"),
            F.sqrt(variance).alias(f"{name}_std_error"),
        ]

    return (
        _join_member_responses(
            assignments.select(CUSTOMER_KEY, "campaign_id", "arm"), campaigns, orders
        )
        .groupBy("campaign_id")
        .agg(
            *(agg_for_arm("count(*)", arm).alias(f"n_{arm}") for arm in _ARMS),
            *build_lift_columns("response", "int(n_orders is not null)"),
            *build_lift_columns("revenue", "revenue"),
        )
    )


def _join_member_responses(
    members: DataFrame, campaigns: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add each member's ``revenue`` and ``n_orders`` (null if there are none) within its campaign's date range.

    Orders are pre-aggregated by buyer and day before the join, which limits skew from hot keys to one row per day.
    """
    first_day, last_day = campaigns.agg(F.min("starts_on"), F.max("ends_on")).first()
    dated_orders = orders.withColumn("day", F.to_date("ordered_at"))
    orders_in_range = dated_orders.filter(
        F.isnotnull(CUSTOMER_KEY) & F.col("day").between(first_day, last_day)
    )
    daily_totals = (
        deduplicate_orders(orders_in_range, CUSTOMER_KEY, "day", "amount")
        .groupBy(F.col(CUSTOMER_KEY).alias("buyer"), "day")
        .agg(F.count("*").alias("n_orders"), sum_amounts("amount").alias("revenue"))
    )
    dated_members = join_small(
        members,
        campaigns.select("campaign_id", "starts_on", "ends_on"),
        ["campaign_id"],
    )
    join_cond = (F.col(CUSTOMER_KEY) == F.col("buyer")) & F.col("day").between(
        F.col("starts_on"), F.col("ends_on")
    )
    return (
        dated_members.join(daily_totals, join_cond, "left")
        .groupBy(*members.columns)
        .agg(
            F.sum("n_orders").alias("n_orders"), sum_amounts("revenue").alias("revenue")
        )
    )


def _match_interests_by_bitmask(
    snapshot: DataFrame, criteria: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Match keywords using bitmasks aggregated along with the customer totals, to avoid shuffling category text."""
    text = F.col(CATEGORIES)
    customer_masks = []
    campaign_masks = {}
    predicates = ["words is null"]
    for idx, words in enumerate(batched(vocabulary, _WORDS_PER_MASK)):
        customer_masks.append(
            F.bit_or(_bit_mask([text.contains(word) for word in words])).alias(
                f"mentioned_{idx}"
            )
        )
        campaign_masks[f"wanted_{idx}"] = _bit_mask(
            [F.array_contains("words", word) for word in words]
        )
        predicates.append(f"mentioned_{idx} & wanted_{idx} != 0")
    customers = segment_snapshot(snapshot, extras=customer_masks)
    return join_small(
        customers, criteria.withColumns(campaign_masks), ["segment"]
    ).filter(" or ".join(predicates))


def _match_interests_by_text(snapshot: DataFrame, criteria: DataFrame) -> DataFrame:
    """Join snapshot rows to campaigns on segment and match keywords by substring. Used for large vocabularies."""
    joined_df = join_small(
        attach_categories(segment_snapshot(snapshot), snapshot), criteria, ["segment"]
    )
    matched_df = joined_df.filter(
        F.isnull("words") | F.exists("words", lambda word: F.contains(CATEGORIES, word))
    )
    return matched_df.select(
        "campaign_id", CUSTOMER_KEY, "segment", "monetary", "min_spend"
    ).distinct()


def _bit_mask(conditions: list[Column]) -> Column:
    return sum(
        (F.when(cond, 1 << bit).otherwise(0) for bit, cond in enumerate(conditions)),
        F.lit(0).cast("long"),
    )
