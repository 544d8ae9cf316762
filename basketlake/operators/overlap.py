"""Building blocks for finding similar indexes without comparing all pairs.

Uses prefix filtering: tickers are ordered globally, rarest first. Two indexes can only be similar
if both have a large enough remaining total at their first shared ticker, so only those few rare
tickers are joined, and a ticker held by nearly every index generates no candidate pairs (Bayardo,
Ma and Srikant, "Scaling up all pairs similarity search").
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from basketlake.operators.joins import lookup_join, fan_out_join
from basketlake.operators.ordered_groups import OrderedGroups, sum_of
from basketlake.schemas import INDEX, TICKER
from basketlake.session import materialize

PAIR_KEYS = (f"{INDEX}_a", f"{INDEX}_b")

_HOLDERS_PER_SALT = 500


def _add_column_suffix(members: DataFrame, suffix: str) -> DataFrame:
    non_key_columns = [
        column for column in members.columns if column not in (TICKER, "salt")
    ]
    return members.withColumnsRenamed(
        {column: f"{column}_{suffix}" for column in non_key_columns}
    )


def ticker_bit() -> Column:
    """Hash the ticker to one of 64 bits, for building bitmap signatures that prune pairs."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(TICKER), lit(64))
    )


def with_remainder(members: DataFrame, amount: Column) -> DataFrame:
    """Add ``remainder``: the index's total ``amount`` in this ticker and all more common ones."""
    holder_counts = members.groupBy(TICKER).agg(count("*").alias("holders"))
    by_frequency_desc = OrderedGroups.of(
        lookup_join(members, holder_counts, [TICKER]),
        [INDEX],
        [desc("holders"), TICKER],
        sized_by=members,
    )
    return materialize(
        by_frequency_desc.running(remainder=sum_of(amount)).rows(), "members"
    )


def candidate_pairs(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct index pairs that satisfy ``condition`` on at least one shared ticker.

    Both inputs are rows from ``with_remainder``; their columns get the suffixes ``_a`` and ``_b``.
    The join key is salted to avoid skew on widely held tickers.
    """
    num_salts = ceil(col("holders") / _HOLDERS_PER_SALT)
    replicated = left.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    salted = right.withColumn("salt", pmod(xxhash64(INDEX), num_salts))
    joined = fan_out_join(
        _add_column_suffix(replicated, "a"),
        _add_column_suffix(salted, "b"),
        [TICKER, "salt"],
    )
    return joined.filter(condition).select(*PAIR_KEYS).distinct()


def shared_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per pair and shared ticker, with the ``members`` columns of both sides."""
    left_members = lookup_join(pairs, _add_column_suffix(members, "a"), [PAIR_KEYS[0]])
    return lookup_join(
        left_members, _add_column_suffix(members, "b"), [PAIR_KEYS[1], TICKER]
    )
