"""Ticker master data: attribute history and ticker-to-issuer mapping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct

from basketlake.operators.graph import connected_components
from basketlake.operators.hot_groups import GroupSizes
from basketlake.operators.joins import lookup_join
from basketlake.operators.positions import weighted_positions
from basketlake.schemas import (
    DATE,
    DESCRIPTION_COLUMNS,
    INDEX,
    NAME,
    SNAPSHOT_KEYS,
    TICKER,
    WEIGHT,
)
from basketlake.session import materialize


def build_attribute_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's name, class and sector.

    ``valid_to`` is exclusive. Each date uses its most frequent description, so a typo in one
    index does not create a new version.
    """
    sort_key = struct(-col("count"), struct(*DESCRIPTION_COLUMNS).alias("description"))
    daily_modes = (
        history.dropna(subset=[TICKER, *DESCRIPTION_COLUMNS])
        .groupBy(TICKER, DATE, *DESCRIPTION_COLUMNS)
        .count()
        .groupBy(TICKER, DATE)
        .agg(F.min(sort_key)["description"].alias("description"))
    )
    window = Window.partitionBy(TICKER).orderBy(DATE)
    has_changed = ~col("description").eqNullSafe(lag("description").over(window))
    return (
        daily_modes.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            TICKER,
            row_number().over(window).alias("version_no"),
            "description.*",
            col(DATE).alias("valid_from"),
            lead(DATE).over(window).alias("valid_to"),
        )
    )


def build_issuer_lineage(history: DataFrame) -> DataFrame:
    """Group tickers into issuers, using connected components over shared names."""
    date_range_aggs = (
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    ticker_names = materialize(
        history.filter(col(TICKER) != "")
        .groupBy(TICKER, NAME)
        .agg(F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")),
        "ticker-names",
    )
    # Linking each ticker to its name's minimum ticker gives the same components as linking all pairs.
    named_tickers = ticker_names.filter(col(NAME) != "")
    min_tickers = named_tickers.groupBy(NAME).agg(F.min(TICKER).alias("target"))
    edges = lookup_join(named_tickers, min_tickers, [NAME]).select(
        col(TICKER).alias("source"), "target"
    )

    components = connected_components(edges).withColumnRenamed("node", TICKER)
    tickers = materialize(
        ticker_names.groupBy(TICKER)
        .agg(*date_range_aggs)
        .join(components, TICKER, "left")
        .withColumn("component", coalesce("component", TICKER)),
        "tickers",
    )
    issuers = tickers.groupBy("component").agg(
        F.min(TICKER).alias("issuer_code"),
        count("*").alias("ticker_count"),
        *date_range_aggs
    )
    return lookup_join(
        tickers.select(TICKER, "component"), issuers, ["component"]
    ).drop("component")


def issuer_weights(history: DataFrame) -> DataFrame:
    """Compute each issuer's total weight per snapshot and the change since its previous snapshot.

    Unlike a ticker series, an issuer series sums all share classes and spans ticker changes.
    """
    issuers = materialize(
        build_issuer_lineage(history).select(TICKER, "issuer_code"), "issuers"
    )
    holdings = history.dropna(subset=[TICKER, WEIGHT])
    # With a shuffle hash join, each task holds only its partition of the tickers.
    # A sort-merge join would sort the entire history.
    issuer_holdings = lookup_join(holdings, issuers.hint("shuffle_hash"), [TICKER])
    return GroupSizes.of(holdings, [INDEX]).summarize(
        issuer_holdings, _aggregate_issuer_weights
    )


def _aggregate_issuer_weights(owned: DataFrame) -> DataFrame:
    weights = (
        weighted_positions(owned, "issuer_code")
        .groupBy(*SNAPSHOT_KEYS, "issuer_code")
        .agg(count("*").alias("ticker_count"), F.sum("weight").alias("weight"))
    )
    previous_weight = lag("weight").over(
        Window.partitionBy(INDEX, "issuer_code").orderBy(DATE)
    )
    return weights.withColumn("weight_change", col("weight") - previous_weight)
