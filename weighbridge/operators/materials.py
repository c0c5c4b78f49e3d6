"""Material breakdowns of recycled and composted tonnage, and recycling recovery rates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    posexplode,
    try_divide,
    when,
)

from weighbridge import fields
from weighbridge.fields import MaterialFamily
from weighbridge.functions.arrays import name_at, packed
from weighbridge.functions.labels import material_label
from weighbridge.functions.measures import (
    classification_group,
    matches_classification,
    in_state_msw_fraction,
)
from weighbridge.functions.numbers import (
    divide,
    finite_or_null,
    null_if_nan,
    total,
    zero_if_null,
)


def _label_at(labels: Sequence[str], position: Column) -> Column:
    return material_label(name_at(map(fields.exported_name, labels), position))


def breakdown(
    reports: DataFrame,
    keys: Sequence[str],
    families: Sequence[MaterialFamily],
    weight: Column,
) -> DataFrame:
    """Compute weighted tons (``amount``) and their fraction of the total (``percent``) by group, family and material.

    The reported total gets its own row and is the denominator, even if the materials do not sum to it. Reports are
    aggregated in wide format, and only the aggregates are unpivoted.
    """
    label_families, labels = zip(
        *((family, label) for family in families for label in family.labels)
    )

    def build_weighted_sums(columns: Iterable[str]) -> Column:
        return array(
            *(expr(f"coalesce(sum(weight * `{column}`), 0D)") for column in columns)
        )

    totals = (
        reports.withColumn("weight", weight)
        .groupBy(*keys)
        .agg(
            build_weighted_sums(map(fields.column_for, labels)).alias("amount"),
            build_weighted_sums(
                label_family.total_column for label_family in label_families
            ).alias("stated"),
        )
    )
    return totals.select(
        *keys, posexplode(arrays_zip("amount", "stated")).alias("pos", "tons")
    ).select(
        *keys,
        name_at(
            (label_family.name for label_family in label_families), col("pos")
        ).alias("family"),
        _label_at(labels, col("pos")).alias("material"),
        "tons.amount",
        divide(col("tons.amount"), col("tons.stated")).alias("percent"),
    )


def family_by_year(current_reports: DataFrame, *families: MaterialFamily) -> DataFrame:
    """Sum in-state municipal tons by ``year_text`` and material for facilities matching each family's classification.

    Values from other facilities are set to null instead of filtered out, so years with no matching facility still
    appear. Multiple families are aggregated in one pass and distinguished by the ``family`` column.
    """
    masked_columns = {
        column: when(
            matches_classification(col("classification"), family.classification),
            col(column),
        )
        for family in families
        for column in (family.total_column, *family.material_columns)
    }
    masked_reports = current_reports.filter(col("year_text").isNotNull()).withColumns(
        masked_columns
    )
    tonnage = breakdown(
        masked_reports, ["year_text", "data_year"], families, in_state_msw_fraction()
    )
    return tonnage if len(families) > 1 else tonnage.drop("family")


def by_classification(current_reports: DataFrame) -> DataFrame:
    """Sum in-state municipal tons for both material families by ``year_text`` and classification."""
    classified = current_reports.dropna(subset=["year_text", "classification"])
    normalized = classified.withColumn(
        "classification", classification_group(col("classification"))
    )
    return breakdown(
        normalized,
        ["year_text", "data_year", "classification"],
        fields.MATERIAL_FAMILIES,
        in_state_msw_fraction(),
    )


def by_county(dated: DataFrame) -> DataFrame:
    """Sum municipal tons and count contributing ``facilities`` by year, county of origin and material.

    Each report is exploded only into its nonzero counties and materials, and those rows are partially aggregated
    in the same task.
    """
    county_columns = fields.county_columns(dated.columns)
    family = col("family")
    position = col("material")
    family_cases = (
        when(matches_classification(col("classification"), f.classification), f.name)
        for f in fields.MATERIAL_FAMILIES
    )
    material_tons = coalesce(
        *(
            when(family == f.name, packed(f.material_columns))
            for f in fields.MATERIAL_FAMILIES
        )
    )
    label = coalesce(
        *(
            when(family == f.name, _label_at(f.materials, position))
            for f in fields.MATERIAL_FAMILIES
        )
    )
    municipal_tons = (
        col("share") / 100 * zero_if_null(fields.PERCENT_MSW) / 100 * col("tons")
    )
    return (
        dated.withColumn("family", coalesce(*family_cases))
        .withColumn("figures", material_tons)
        .filter(family.isNotNull())
        .select("*", posexplode(packed(county_columns)).alias("county", "share"))
        .filter(col("share") != 0)
        .select("*", posexplode("figures").alias("material", "tons"))
        .filter(col("tons") != 0)
        .groupBy("data_year", "county", "family", "material")
        .agg(count("*").alias("facilities"), F.sum(municipal_tons).alias("amount"))
        .withColumns(
            {
                "county": name_at(
                    map(fields.origin_name, county_columns), col("county")
                ),
                "material": label,
            }
        )
    )


def with_recovery_tons(reports: DataFrame) -> DataFrame:
    """Add in-state municipal ``tons_recycled`` and the ``tons_received`` implied by the contamination rate.

    Nulls are not filled: without a contamination rate, the received tonnage is unknown.
    """
    in_state_percent = 100 - col(fields.OUT_OF_STATE)
    msw_percent = col(fields.PERCENT_MSW)
    recycled = col(fields.TONS_RECYCLED) * in_state_percent / 100 * msw_percent / 100
    received = divide(recycled, (100 - col(fields.CONTAMINATION)) / 100)
    return reports.withColumns({"tons_recycled": recycled, "tons_received": received})


def recovery_totals() -> list[Column]:
    """Return sums of the :func:`with_recovery_tons` columns. Each skips nulls independently; NaN sums become null."""
    return [
        null_if_nan(total(name)).alias(name)
        for name in ("tons_recycled", "tons_received")
    ]


def with_recovery_rate(totals: DataFrame) -> DataFrame:
    """Add the percentage of received material that was uncontaminated. Missing rates can push it above 100."""
    rate = finite_or_null(try_divide("tons_recycled", "tons_received") * 100)
    return totals.withColumn("annual_recycling_uncontaminated_rate", rate)


def recovery_rates(current_reports: DataFrame) -> DataFrame:
    """Compute the tonnage-weighted uncontaminated recycling rate by ``year_text``."""
    reports = with_recovery_tons(current_reports.filter(col("year_text").isNotNull()))
    return with_recovery_rate(
        reports.groupBy("year_text", "data_year").agg(*recovery_totals())
    )
