"""Field definitions for the annual report form.

Staff refer to fields by their form labels. The filing system exports each field under a name derived from its label,
and this package uses the lowercased export name as the column name.
"""

from collections.abc import Iterable
from dataclasses import dataclass

# Overrides for labels whose exported name does not follow the naming convention.
_MISSPELT_FIELD_NAMES = {
    "Combined Total Material for Composting": "Combined_Total_Material_for_Compostion__c"
}
_LABEL_TO_NAME = str.maketrans(" -", "__", "()/")


def exported_name(label: str) -> str:
    """``Total Material managed by AD/C`` is exported as ``Total_Material_managed_by_ADC__c``."""
    return _MISSPELT_FIELD_NAMES.get(label, f"{label.translate(_LABEL_TO_NAME)}__c")


def column_for(label: str) -> str:
    """Return the column name for a form label."""
    return exported_name(label).lower()


@dataclass(frozen=True)
class MaterialFamily:
    """A form section: the labels of its reported total and materials, and the facility classification it applies to."""

    name: str
    classification: str
    total: str
    materials: tuple[str, ...]

    @property
    def labels(self) -> tuple[str, ...]:
        return (self.total, *self.materials)

    @property
    def total_column(self) -> str:
        return column_for(self.total)

    @property
    def material_columns(self) -> tuple[str, ...]:
        return tuple(map(column_for, self.materials))


# Form labels, spelled exactly as in the filing system.
_GENERAL_LABELS = (
    "Calendar Year",
    "Facility Name",
    "Municipal Solid Waste",
    "Annual Recycling Contamination Rate",
    "Out of State",
)
_HEADLINE_LABELS = (
    "Combined Total of Material Recycled",
    "Total Materials sent to composting",
    "Total Material managed by AD/C",
    "Municipal Waste In-State (in Tons)",
    "Total Materials recycled",
    "Combined Total Material for Composting",
    "Combined Total Material for Combustion",
    "Total Materials combusted",
    "Total waste tires recycled (in Tons)",
    "Total WT for combustion (in Tons)",
    "Total Material Received Compost",
)
RECYCLED = MaterialFamily(
    name="recycled",
    classification="Recycling",
    total="Combined Total of Material Recycled",
    materials=(
        "Total Paper Materials recycled",
        "Total Plastic Materials recycled",
        "Total Glass Materials recycled",
        "Total Metal Materials recycled",
        "Total Rubber Materials recycled",
        "Total Leather Materials recycled",
        "Total Textile Materials recycled",
        "Total Wood Materials recycled",
        "Total Tires recycled",
        "Total Electronics recycled",
        "Total ICD recycled",
        "Total SW Stream Materials recycled",
    ),
)
COMPOSTED = MaterialFamily(
    name="composted",
    classification="Composts",
    total="Total Material Received Compost",
    materials=(
        "Total Paper and Paperboard receiced (C)",
        "Total Plastic Materials received (C)",
        "Total Rubber Materials received (C)",
        "Total Leather Materials received (C)",
        "Total Textile Materials received (C)",
        "Total Wood Materials received (C)",
        "Total Yard Trimmings received (C)",
        "Total Food received (C)",
        "Total Agricultural Organics received",
        "Total BFS received",
        "Total Drywall received",
        "Total Other CM received",
    ),
)

MATERIAL_FAMILIES = (RECYCLED, COMPOSTED)
REQUIRED_LABELS = tuple(
    dict.fromkeys(
        _GENERAL_LABELS + _HEADLINE_LABELS + RECYCLED.labels + COMPOSTED.labels
    )
)

# Percentages, from 0 to 100.
PERCENT_MSW = column_for("Municipal Solid Waste")
CONTAMINATION = column_for("Annual Recycling Contamination Rate")
OUT_OF_STATE = column_for("Out of State")

TONS_RECYCLED = RECYCLED.total_column
TONS_COMPOSTED = column_for("Total Materials sent to composting")
TONS_DIGESTED = column_for("Total Material managed by AD/C")
TONS_LANDFILLED = column_for("Municipal Waste In-State (in Tons)")
MEASURED_COLUMNS = (TONS_RECYCLED, TONS_COMPOSTED, TONS_DIGESTED, TONS_LANDFILLED)

# The form has a precision of 0.01 tons, so values that differ by less than this are treated as equal.
TONS_TOLERANCE = 0.005

HEADLINE_COLUMNS = tuple(map(column_for, _HEADLINE_LABELS))
TONNAGE_COLUMNS = (
    HEADLINE_COLUMNS + RECYCLED.material_columns + COMPOSTED.material_columns
)
# All headline totals count as landfill diversion, except tons landfilled and tons only received by a composter.
DIVERSION_COLUMNS = tuple(
    c for c in HEADLINE_COLUMNS if c not in (TONS_LANDFILLED, COMPOSTED.total_column)
)

# Substring that identifies a county share column.
COUNTY_COLUMN_MARKER = "_county"

# Special values used in place of a county name.
OUT_OF_STATE_NAME = "Out of State"
STATEWIDE_NAME = "Statewide"
UNKNOWN_COUNTY = "Unknown"


def county_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns holding each county's percentage of a facility's material. These vary with the schema."""
    return [column for column in columns if COUNTY_COLUMN_MARKER in column.lower()]


def share_columns(columns: Iterable[str]) -> list[str]:
    """Return the percentage columns for all origins: counties first, then out of state."""
    return [*county_columns(columns), OUT_OF_STATE]


def percent_columns(columns: Iterable[str]) -> list[str]:
    """Return all percentage columns, whose values should be between 0 and 100."""
    return [PERCENT_MSW, CONTAMINATION, *share_columns(columns)]


def number_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns for all numeric form fields."""
    return [*percent_columns(columns), *TONNAGE_COLUMNS]


def origin_name(column: str) -> str:
    """Map an origin column to its display name: ``brindle_fork_county__c`` -> ``Brindle Fork County``."""
    if column == OUT_OF_STATE:
        return OUT_OF_STATE_NAME
    return " ".join(word.capitalize() for word in column.removesuffix("__c").split("_"))
