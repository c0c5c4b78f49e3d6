"""Record linkage for orphan reports, which have no facility id.

All orphans of a year are treated as versions of one report, so deduplication drops the tons of all but the latest.
Each report yields match keys, such as its name or phone number, and facilities whose reports share a key become
candidates. A key's weight is divided among its candidates, so a chain's shared website is weak evidence, but may be
enough when combined with a branch's profile. Candidates come from an equi-join on the keys, never a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from weighbridge import fields
from weighbridge.functions.arrays import packed
from weighbridge.functions.measures import classification_group
from weighbridge.functions.text import name_key, phone_key, web_key
from weighbridge.models.common import TEST
from weighbridge.operators import counties, reports
from weighbridge.operators.skew import first_per_group, salted_lookup, top_per_group

ORPHAN, KNOWN = "orphan", "known"
# Weight of each match key when it is unique to one facility. A profile is a classification plus the reported origins.
WEIGHTS = {
    "name": 4,
    "start_of_name": 3,
    "figures_and_profile": 3,
    "phone_and_profile": 2,
    "phone": 1,
    "website_and_profile": 1,
    "website": 1,
}
# A report under an unknown name is more likely a new branch than a renamed one, so shared contacts are not enough.
MIN_SCORE_WITH_NAME, MIN_SCORE_WITHOUT_NAME = 3, 1
# Match keys shared by more facilities than this are not selective enough and are ignored.
MAX_FACILITIES_PER_MATCH_KEY = 8


def build_match_keys(submitted_reports: DataFrame) -> DataFrame:
    """Return one row per report: ``id``, ``facility_id``, hashed match keys by type in ``clues``, and ``split``.

    The split is ``orphan``, ``known``, or ``test`` for a 5% holdout of the reports that have a facility id.
    """
    tokens = regexp_extract_all(lower("facility_name"), lit(r"[\p{L}\p{N}]+"), 0)
    name = name_key(col("facility_name"))
    prefix = nullif(array_join(F.slice(tokens, 1, 3), " "), lit(""))
    phone = phone_key(regexp_replace("phone", r"(?i)(?:x|ext\.?) *[0-9]+ *$", ""))
    website = regexp_replace(
        web_key(col("website")), r"^(?:https?://)?(?:www\.)?|/$", ""
    )
    tons = packed(fields.TONNAGE_COLUMNS)
    tonnages = when(array_max(tons) > 0, transform(tons, lambda x: zeroifnull(x)))
    origins = transform(
        packed(fields.share_columns(submitted_reports.columns)),
        lambda share: (share > 0).eqNullSafe(True),
    )
    profile = xxhash64(classification_group(col("classification")), origins)

    def hash_key(value: Column, *context: Column) -> Column:
        return when(value.isNotNull(), xxhash64(value, *context))

    match_keys = {
        "name": hash_key(coalesce(name, prefix)),
        "start_of_name": hash_key(prefix),
        "figures_and_profile": hash_key(tonnages, profile),
        "phone_and_profile": hash_key(phone, profile),
        "phone": hash_key(phone),
        "website_and_profile": hash_key(website, profile),
        "website": hash_key(website),
    }
    split = when(
        col("facility_id") != "", when(col("id") % 20 == 0, TEST).otherwise(KNOWN)
    ).otherwise(ORPHAN)
    key_struct = struct(
        *(value.alias(key_type) for key_type, value in match_keys.items())
    )
    return submitted_reports.select(
        "id", "facility_id", key_struct.alias("clues"), split.alias("split")
    ).distinct()


def link(match_keys: DataFrame) -> DataFrame:
    """Link each orphan and test report, returning ``linked_facility_id``, ``score`` and matched keys as ``evidence``.

    The highest-scoring facility is linked, with ties broken by lowest id. Reports below the threshold stay unlinked.
    ``expected_facility_id`` is a test report's true facility, if that facility appears in the known split.
    """
    known = match_keys.filter(col("split") == KNOWN)
    to_link = match_keys.filter(col("split") != KNOWN)
    facility_keys = _explode_match_keys(known, "facility_id").distinct()
    facilities_by_key = (
        top_per_group(
            facility_keys,
            ["clue", "kind"],
            ["facility_id"],
            MAX_FACILITIES_PER_MATCH_KEY + 1,
        )
        .groupBy("clue", "kind")
        .agg(collect_list("facility_id").alias("owners"))
        .filter(size("owners") <= MAX_FACILITIES_PER_MATCH_KEY)
    )
    scores = (
        salted_lookup(
            _explode_match_keys(to_link, "id"),
            facilities_by_key,
            ["clue", "kind"],
            "id",
            "inner",
        )
        .selectExpr(
            "id",
            "kind",
            "weight / size(owners) AS worth",
            "explode(owners) AS candidate",
        )
        .groupBy("id", "candidate")
        .agg(
            F.round(F.sum("worth"), 6).alias("score"),
            sort_array(collect_list("kind")).alias("evidence"),
        )
    )
    best_matches = first_per_group(scores, ["id"], [desc("score"), "candidate"])
    facilities = known.select(
        "facility_id", col("facility_id").alias("expected_facility_id")
    ).distinct()
    min_score = when(isnull("clues.name"), MIN_SCORE_WITHOUT_NAME).otherwise(
        MIN_SCORE_WITH_NAME
    )
    return (
        salted_lookup(to_link, facilities, ["facility_id"], "id")
        .join(best_matches, "id", "left")
        .withColumn(
            "linked_facility_id", when(col("score") >= min_score, col("candidate"))
        )
        .select(
            "id",
            "split",
            "expected_facility_id",
            "linked_facility_id",
            "score",
            "evidence",
        )
    )


def _explode_match_keys(match_keys: DataFrame, id_column: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{key_type}', {weight}, clues.{key_type}"
        for key_type, weight in WEIGHTS.items()
    )
    stacked = match_keys.selectExpr(
        id_column, f"stack({len(WEIGHTS)}, {stack_args}) AS (kind, weight, clue)"
    )
    return stacked.filter("clue IS NOT NULL")


def evaluate(links: DataFrame) -> DataFrame:
    """Compute linkage accuracy on the test split, overall and for reports whose facility is not in the known split."""
    is_new = isnull("expected_facility_id")
    is_correct = expr("int(expected_facility_id <=> linked_facility_id)")
    return links.filter(col("split") == TEST).agg(
        count("*").alias("reports"),
        avg(is_correct).alias("share_right"),
        count_if(is_new).alias("reports_of_unknown_facilities"),
        avg(when(is_new, is_correct)).alias("share_rightly_unlinked"),
    )


def statewide_effect(
    submitted_reports: DataFrame, orphan_links: DataFrame
) -> DataFrame:
    """Compare yearly statewide tons before (``published``) and after (``relinked``) assigning orphans to facilities.

    A year's total can also decrease, when a previously counted orphan is superseded by or supersedes another report.
    """
    linked = submitted_reports.join(
        orphan_links.select("id", "linked_facility_id"), "id", "left"
    )
    relinked = linked.withColumn(
        "facility_id", coalesce("linked_facility_id", "facility_id")
    )
    before, after = (
        counties.statewide_totals(reports.current_reports(df)).selectExpr(
            "data_year",
            f"{counties.STATE_PREFIX}msw_diverted_total AS diverted_{suffix}",
            f"{counties.STATE_PREFIX}msw_landfilled AS landfilled_{suffix}",
        )
        for suffix, df in (("published", submitted_reports), ("relinked", relinked))
    )
    return before.join(after, "data_year")
