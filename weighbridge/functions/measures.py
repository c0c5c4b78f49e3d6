"""Column expressions for municipal solid waste (MSW) measures on conformed reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, try_divide, when

from weighbridge import fields
from weighbridge.functions.numbers import divide, row_total, zero_if_null

DIVERTED_MEASURES = ("msw_recycled", "msw_composted", "msw_digested")
MEASURES = (*DIVERTED_MEASURES, "msw_landfilled")
FACILITY_METRICS = (*MEASURES, "msw_recycling_rate")
REGION_METRICS = (*MEASURES, "msw_diverted_total", "msw_recycling_rate")

# Maps each alias to its canonical classification.
_CLASSIFICATION_ALIASES = {"Recycling Facility Non-Permitted": "Recycling"}


def msw_measures() -> dict[str, Column]:
    """Return a report's MSW tons by treatment method. Landfilled tons are already MSW-only, so are not scaled."""
    msw_fraction = col(fields.PERCENT_MSW) / 100
    return {
        "msw_recycled": msw_fraction * col(fields.TONS_RECYCLED),
        "msw_composted": msw_fraction * col(fields.TONS_COMPOSTED),
        "msw_digested": msw_fraction * col(fields.TONS_DIGESTED),
        "msw_landfilled": col(fields.TONS_LANDFILLED),
    }


def diverted_tons(prefix: str = "") -> Column:
    """Sum recycled, composted and digested tons. Returns null if any of them is null."""
    recycled, composted, digested = (
        col(prefix + measure) for measure in DIVERTED_MEASURES
    )
    return recycled + composted + digested


def recycling_rate(diverted: Column, landfilled: Column) -> Column:
    """Compute the percentage diverted from landfill. Null with no tonnage; infinite if negative tons zero the total."""
    return divide(diverted, diverted + landfilled) * 100


def recycling_rate_or_null(diverted: Column, landfilled: Column) -> Column:
    """Compute the recycling rate, or null if total tonnage is zero, since charts cannot plot infinity."""
    return try_divide(diverted, diverted + landfilled) * 100


def handled_tons() -> Column:
    """Sum a report's headline tonnage columns, as a measure of facility size."""
    return row_total(fields.HEADLINE_COLUMNS)


def in_state_msw_fraction() -> Column:
    """Compute the fraction of a report's tonnage that is in-state MSW.

    Null percentages default to zero: a null out-of-state share means all in-state, and a null MSW share means no MSW.
    """
    return (
        (100 - zero_if_null(fields.OUT_OF_STATE))
        / 100
        * zero_if_null(fields.PERCENT_MSW)
        / 100
    )


def classification_group(classification: Column) -> Column:
    """Map a classification to its canonical group, so non-permitted recyclers count as ``Recycling``."""
    alias_cases = (
        when(classification == alias, group)
        for alias, group in _CLASSIFICATION_ALIASES.items()
    )
    return coalesce(*alias_cases, classification)


def matches_classification(classification: Column, target: str) -> Column:
    """Check whether a classification is ``target`` or one of its aliases."""
    return classification.isin(
        target,
        *(alias for alias, group in _CLASSIFICATION_ALIASES.items() if group == target)
    )
