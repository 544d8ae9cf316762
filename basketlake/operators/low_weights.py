"""Factor attribution for the low weights of stocks outside the top ranks.

An index weights a member by quantity times price, so every weight is a product of three factors:

* breadth: 100 divided by the number of members, i.e. the average member's weight;
* quantity: the member's theoretical quantity divided by the snapshot's mean quantity;
* price: the residual, i.e. the price implied by the weight, relative to the snapshot's.

The factors are additive in log space, so a stock's gap to the top stocks decomposes exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnull,
    least,
    lit,
    ln,
    struct,
    when,
    zeroifnull,
)

from basketlake.functions.aggregates import exact_mean, ratio
from basketlake.operators.joins import lookup_join
from basketlake.operators.summaries import TOP_STOCKS, top_stocks
from basketlake.schemas import NAME, QUANTITY, SNAPSHOT_KEYS, TICKER, WEIGHT
from basketlake.session import materialize

FACTORS = ("breadth", "quantity", "price")


def explain_low_weights(history: DataFrame, leaders: int = TOP_STOCKS) -> DataFrame:
    """Decompose by factor the log-weight gap between the top ``leaders`` and each other stock.

    Rows are first deduplicated to positions, so duplicates do not affect the attribution. Only
    positions with a positive weight and quantity are used; ``typical_weight`` is their geometric
    mean weight, and ``main_factor`` is the factor with the most negative effect. A stock whose gap
    cannot be computed has null effects, with the reason in ``unexplained``.
    """
    weight, quantity = col(WEIGHT), col(QUANTITY)
    by_position = history.filter(col(TICKER).isNotNull()).groupBy(
        *SNAPSHOT_KEYS, TICKER
    )
    members = by_position.agg(
        *(F.max(name).alias(name) for name in (NAME, WEIGHT, QUANTITY))
    )
    snapshot_means = members.groupBy(*SNAPSHOT_KEYS).agg(
        (100 / count("*")).alias("even_weight"),
        exact_mean(when(quantity > 0, quantity)).alias("even_quantity"),
    )
    log_breadth = ln("even_weight")
    log_quantity = ln(ratio(quantity, col("even_quantity")))
    log_factors = dict(
        zip(
            FACTORS,
            (log_breadth, log_quantity, ln(weight) - log_breadth - log_quantity),
        )
    )
    factor_means = (
        lookup_join(
            members.filter((weight > 0) & (quantity > 0)), snapshot_means, SNAPSHOT_KEYS
        )
        .groupBy(NAME)
        .agg(
            count("*").alias("position_count"),
            exp(avg(ln(weight))).alias("typical_weight"),
            *(
                avg(log_value).alias(factor)
                for factor, log_value in log_factors.items()
            ),
        )
    )
    names = history.select(NAME).dropna().distinct()
    stocks = materialize(names.join(factor_means, NAME, "left"), "factors")
    is_leader = col(NAME).isin(
        [row[NAME] for row in top_stocks(history, leaders).collect()]
    )
    benchmark = stocks.filter(is_leader).agg(*map(avg, FACTORS)).first()
    effects = {
        name: col(name) - lit(baseline) for name, baseline in zip(FACTORS, benchmark)
    }
    gap = sum(effects.values())
    main_factor = least(
        *(struct(effect, lit(name).alias("name")) for name, effect in effects.items())
    )
    reason = when(isnull("position_count"), "no_usable_position")
    return stocks.filter(~is_leader).select(
        NAME,
        zeroifnull("position_count").alias("position_count"),
        "typical_weight",
        gap.alias("log_weight_gap"),
        *(effect.alias(f"{name}_effect") for name, effect in effects.items()),
        when(gap.isNotNull(), main_factor["name"]).alias("main_factor"),
        reason.when(gap.isNull(), "no_usable_leader").alias("unexplained"),
    )
