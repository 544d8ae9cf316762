"""Extract common factors from members' daily relative weight changes.

The changes form a tall matrix with a row per series and a column per date, and the factors are its
leading right singular vectors. The executors reduce it to its Gram matrix, which has one row and
column per date regardless of the number of series, and only that is decomposed on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lag,
    least,
    lit,
    ln,
    struct,
    unix_date,
)

from basketlake.functions.aggregates import ratio
from basketlake.operators.positions import (
    repartition_by_series,
    held_positions,
    series_window,
)
from basketlake.schemas import DATE, SERIES_KEYS
from basketlake.session import register_module_by_value, create_small_dataframe

register_module_by_value(__name__)

_LARGEST_LOG_MOVE = 0.1
_SERIES_PER_BLOCK = 2048


def comovement_factors(refined_history: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each factor's loading per date and its share of the total sum of squares."""
    held = held_positions(refined_history)
    calendar = held.select(DATE).distinct().select(DATE, unix_date(DATE).alias("day"))
    dates = sorted(calendar.collect())
    log_changes = _moves(held_positions(repartition_by_series(refined_history)))
    gram = _gram_matrix(log_changes, np.array([date.day for date in dates]))

    eigvals, eigvecs = np.linalg.eigh(gram)
    sum_of_squares = np.trace(gram)
    rows = []
    for factor_no, eigval, eigvec in zip(
        range(1, n_factors + 1), eigvals[::-1], eigvecs.T[::-1]
    ):
        share = float(max(eigval, 0) / sum_of_squares) if sum_of_squares else 0.0
        loadings = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
        rows += [
            (factor_no, date[DATE], float(value), share)
            for date, value in zip(dates, loadings)
        ]
    schema = f"factor_no int, {DATE} date, loading double, explained_share double"
    return create_small_dataframe(refined_history.sparkSession, rows, schema)


def _moves(held: DataFrame) -> DataFrame:
    """Return one row per series with its clipped log weight changes, at most one per date."""
    log_change = ln(ratio(col("weight"), lag("weight").over(series_window())))
    clipped = greatest(least("move", lit(_LARGEST_LOG_MOVE)), lit(-_LARGEST_LOG_MOVE))
    entry = struct(unix_date(DATE).alias("day"), clipped.alias("move"))
    changes = held.withColumn("move", log_change).filter(col("move") != 0)
    return (
        changes.groupBy(*SERIES_KEYS)
        .agg(collect_list(entry).alias("moves"))
        .select("moves")
    )


def _gram_matrix(log_changes: DataFrame, days: np.ndarray) -> np.ndarray:
    partial_sums = log_changes.mapInArrow(
        lambda batches: _partial_gram(batches, days),
        "first long, second long, product double",
    )
    cells = (
        partial_sums.groupBy("first", "second")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    i = cells["first"].to_numpy()
    j = cells["second"].to_numpy()
    gram = np.zeros((len(days), len(days)))
    gram[i, j] = gram[j, i] = cells["product"].to_numpy()
    return gram


def _partial_gram(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(days), len(days)))
    for batch in batches:
        for start in range(0, batch.num_rows, _SERIES_PER_BLOCK):
            series = batch["moves"].slice(start, _SERIES_PER_BLOCK)
            entries = series.flatten()
            block = np.zeros((len(series), len(days)))
            row = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
            column = np.searchsorted(days, entries.field("day").to_numpy())
            block[row, column] = entries.field("move").to_numpy()
            gram += block.T @ block
    i, j = np.nonzero(np.triu(gram))
    yield pa.record_batch({"first": i, "second": j, "product": gram[i, j]})
