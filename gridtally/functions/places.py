"""Names and codes of countries and grid zones."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries that the reports show by their code.
COUNTRY_CODES = {"Italy": "IT", "Sweden": "SE"}


def to_country_code(
    column: str = "country", codes: Mapping[str, str] = COUNTRY_CODES
) -> Column:
    """Map country names to ``codes`` by exact match. Unmatched values and nulls are unchanged."""
    country = F.col(column)
    return F.coalesce(
        *(F.when(country == name, code) for name, code in codes.items()), country
    )


def zone_country_code(column: str = "zone_id") -> Column:
    """Extract the country code from a zone id: everything before the first hyphen."""
    return F.substring_index(column, "-", 1)


def is_national(column: str = "zone_id") -> Column:
    """Check whether a zone covers a whole country, i.e. its id has no region suffix."""
    return ~F.col(column).contains("-")
