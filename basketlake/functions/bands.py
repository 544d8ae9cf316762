"""Binning of theoretical quantities into size bands."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Exclusive lower bound of each band, in descending order.
BAND_LOWER_BOUNDS = {
    "Muito Alta": 5_000_000_000,
    "Alta": 3_000_000_000,
    "Média": 1_000_000_000,
}
LOWEST_BAND = "Baixa"


def size_band(quantity: Column) -> Column:
    """Return a quantity's size band. Lower bounds are exclusive; nulls map to the lowest band."""
    band_cases = [
        when(quantity > bound, band) for band, bound in BAND_LOWER_BOUNDS.items()
    ]
    return coalesce(*band_cases, lit(LOWEST_BAND))
