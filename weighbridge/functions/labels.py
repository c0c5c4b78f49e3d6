"""Display labels for the filing system's field names and the registry's facility types."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, translate, when

# Dashboard text for the form's abbreviations: substring patterns first, then whole-label patterns.
_ABBREVIATIONS = {
    " CM": " Compostable Material",
    "SW Stream": "Other Solid Waste Stream Materials",
    "ICD": "Industrial, Construction, and Demolition Materials",
    r"^Paper\z": "Paper and Paperboard",
    r"^BFS\z": "Biosolids, Food Processing Residuals, and Sewage Sludge",
}


def field_name_to_label(field_name: Column) -> Column:
    """Convert an exported field name to a display label: ``Out_of_State__c`` becomes ``Out of State``."""
    return translate(replace(field_name, lit("__c")), "_", " ")


def material_label(field_name: Column) -> Column:
    """Extract the material from a tonnage field name: ``Total_Yard_Trimmings_received_C__c`` gives ``Yard Trimmings``.

    Uses a pattern instead of a fixed list, so materials added to the form are labelled automatically.
    """
    material = regexp_replace(
        field_name, r"(?s)^.*?Total_(.+)_(?:recei|recycled).*", "$1"
    )
    label = field_name_to_label(regexp_replace(material, r"_Materials\z", ""))
    for pattern, replacement in _ABBREVIATIONS.items():
        label = regexp_replace(label, pattern, replacement)
    return label


def is_share_field(field_name: Column) -> Column:
    """Check whether an exported field holds an origin percentage (county or out of state)."""
    return field_name.contains("_County") | (field_name == "Out_of_State__c")


def type_filter(facility_type: Column) -> Column:
    """Return the map filter category, grouping materials recovery facilities (MRFs) with recycling facilities."""
    return when(
        facility_type == "Recycling Facility - MRF", "Recycling Facility"
    ).otherwise(facility_type)
