"""Account-team jobs: how partners change, what they cost, and users they are credited for twice.

Each job takes (spark, root). They read the first converters of the December 2024 close, or
of every month in the data, and shrink them to one row per user or partner in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import UID, UID_MISSING
from ..operators.segments import is_clean, is_fraud, partner_users
from ..operators.summary import fraud_rate, partner_event_grid
from ..tables import Tables
from .backfill import backfill_close
from .report import close_for

_CELL = ["region", "model", "platform", "Event_Name"]
_REPORT = ["period_start", "region", "model"]
REGISTRATION = "conversionStep_[registration]_success"
LATER_EVENTS = ("ftd1", "ftd2", "std1", "dep300")
PRICE = r"^[0-9]+(\.[0-9]+)?\z"


def _sums(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(F.col(m).cast("long")).alias(m) for m in measures])


def partner_rate_alerts(spark: SparkSession, root: str, margin: float = 5.0, min_users: int = 20) -> DataFrame:
    """Partners whose fraud rate rose by more than `margin` points over the month before.

    Rates are over both platforms and all conversion events. Both months need `min_users`
    users. The largest rise of each month, region and model comes first. The windows hold
    partners and months, never users.
    """
    tables = Tables(spark, root)
    months = _sums(backfill_close(tables.events, tables.flag_lines).counts, [*_REPORT, "Partner"], ["fraud", "total"])
    months = months.withColumn("fraud_pct", fraud_rate("fraud", "total"))
    history = Window.partitionBy("region", "model", "Partner").orderBy("period_start")
    before = F.lag(F.struct("period_start", "fraud", "total", "fraud_pct")).over(history)
    rises = (months.withColumn("prev", before)
             .where(F.col("prev.period_start") == F.add_months("period_start", -1))
             .withColumn("rise", F.round(F.col("fraud_pct") - F.col("prev.fraud_pct"), 2))
             .where((F.col("rise") > margin) & (F.least("total", "prev.total") >= min_users)))
    largest_first = Window.partitionBy(*_REPORT).orderBy(F.desc("rise"), F.desc("total"), "Partner")
    return rises.select(*_REPORT, F.row_number().over(largest_first).alias("position"), "Partner",
                        *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in ("fraud", "total", "fraud_pct")],
                        "fraud", "total", "fraud_pct", "rise")


def repeat_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Users counted as first converters of an event in a month after an earlier one counted them.

    Shows the partner credited now and the one credited first. Users without an id are left out.
    """
    tables = Tables(spark, root)
    first = backfill_close(tables.events, tables.flag_lines).first_events.where(F.col("AppsFlyer_ID").isNotNull())
    months = Window.partitionBy(*_CELL, "AppsFlyer_ID").orderBy("period_start")
    return (first.select("period_start", *_CELL, "AppsFlyer_ID", "Partner",
                         F.first("period_start").over(months).alias("first_period_start"),
                         F.first("Partner").over(months).alias("first_partner"))
            .where(F.col("first_period_start") < F.col("period_start")))


def known_fraud_in_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean first converters whom any flag line with a reason names, per cell and listed partner.

    Flags are matched per event in the close, so a user flagged for another event, date or
    app counts as clean there. `user_fraud_pct` is the rate with these users added.
    """
    close = close_for(spark, root)
    flagged = (close.flag_lines.where(F.col("Fraud_Reason").isNotNull())
               .select("AppsFlyer_ID").where(F.col("AppsFlyer_ID").isNotNull()).distinct().withColumn("flagged", F.lit(True)))
    measures = ["fraud", "clean", "total", "known"]
    users = partner_users(close.users).join(flagged, "AppsFlyer_ID", "left").select(
        *_CELL, "Partner", is_fraud().cast("int").alias("fraud"), is_clean().cast("int").alias("clean"), F.lit(1).alias("total"),
        (is_clean() & F.coalesce("flagged", F.lit(False))).cast("int").alias("known"))
    zeros = partner_event_grid(close.partners).select(*_CELL, "Partner", *[F.lit(0).alias(m) for m in measures])
    return (_sums(users.unionByName(zeros), [*_CELL, "Partner"], measures)
            .withColumn("user_fraud_pct", fraud_rate(F.col("fraud") + F.col("known"), "total")))


def partner_fraud_cost(spark: SparkSession, root: str) -> DataFrame:
    """What first converters cost, and the part paid for fraudulent ones, per partner and currency.

    Only plain decimal numbers count as prices; other values are counted in `unpriced`.
    """
    price = F.when(F.col("Cost_Value").rlike(PRICE), F.col("Cost_Value").try_cast("double"))
    users = partner_users(close_for(spark, root).users).withColumn("price", price)
    return users.groupBy(*_CELL, "Partner", "Cost_Currency").agg(
        F.count("*").alias("users"), F.count_if(is_fraud()).alias("fraud_users"), F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum(F.when(is_fraud(), F.col("price"))), F.lit(0.0)).alias("fraud_cost"))


def attribution_model_shift(spark: SparkSession, root: str) -> DataFrame:
    """Why a partner's users differ between the two attribution models.

    Per region, platform, event and partner: users that both models credit to the partner
    (`both`), that the other model credits elsewhere (`new_moved`, `old_moved`), and that
    the other model does not count (`new_only`, `old_only`).
    """
    keys = ["region", "platform", "Event_Name"]

    def of(model: str) -> list:
        mine = F.col("model") == model
        return [F.max(F.when(mine, F.col("Partner"))).alias(model), F.max(mine).alias(f"in_{model}")]

    users = close_for(spark, root).first_events.groupBy(*keys, UID, UID_MISSING).agg(*of("NEW"), *of("OLD"))
    same = F.coalesce(F.col("NEW") == F.col("OLD"), F.lit(False))

    def credit(mine: str, other: str) -> Column:
        label = F.when(same, "both").when(F.col(f"in_{other}"), f"{mine.lower()}_moved").otherwise(f"{mine.lower()}_only")
        return F.struct(F.col(mine).alias("Partner"), label.alias("credit"))

    credits = F.when(same, F.array(credit("NEW", "OLD"))).otherwise(F.array(credit("NEW", "OLD"), credit("OLD", "NEW")))
    rows = users.select(*keys, F.inline(credits)).where(F.col("Partner").isNotNull())
    return rows.groupBy(*keys, "Partner").agg(
        *[F.count_if(F.col("credit") == c).alias(c) for c in ("both", "new_moved", "new_only", "old_moved", "old_only")])


def partner_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per listed partner: registered users, and those who also reached each other conversion event.

    Tells partners that bring customers from those that bring sign-ups. The partner is the
    one credited with the registration; later events count whatever their time or partner.
    """
    close = close_for(spark, root)
    keys = ["region", "model", "platform"]
    measures = ["registered", *LATER_EVENTS, "converted"]
    registered = F.col("Event_Name") == REGISTRATION
    users = (close.first_events.where(F.col("AppsFlyer_ID").isNotNull()).groupBy(*keys, "AppsFlyer_ID")
             .agg(F.max(F.when(registered, F.col("Partner"))).alias("Partner"), F.max(registered.cast("int")).alias("registered"),
                  *[F.max((F.col("Event_Name") == e).cast("int")).alias(e) for e in LATER_EVENTS])
             .where(F.col("Partner").isNotNull())
             .withColumn("converted", F.greatest(*LATER_EVENTS)).drop("AppsFlyer_ID"))
    zeros = close.partners.select(*keys, "Partner", *[F.lit(0).alias(m) for m in measures])
    return _sums(users.unionByName(zeros), [*keys, "Partner"], measures)
