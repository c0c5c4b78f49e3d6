"""Synthetic training data for the PII span classifier, for use when no real annotations exist.

Each example is a real document with one injected value: either synthetic PII or a similar-looking hard negative, with
or without a context cue. The surrounding text is the document's own, so the classifier learns contexts from the corpus.
"""

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    pmod,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from weighbridge.llm.columns import nested_literal, let, text_or_empty
from weighbridge.llm.ordering import bounded_sample
from weighbridge.llm.pii_candidates import iban_remainder, luhn_remainder
from weighbridge.operators.skew import broadcast_if_small
from weighbridge.sources.workspace import stage, stage_with_count

# Format placeholders for a random character. In addition, "!" is a Luhn check digit and "??" are IBAN check digits.
_WILDCARDS = {
    "#": digits,
    "%": digits[2:],
    "*": ascii_lowercase,
    "~": digits + "abcdef",
}
# Prefixes inserted before a value. An empty option adds no prefix, and hard negative prefixes only resemble cues.
_PHONE_PREFIXES = "phone:|call me on|ring|fax|Tel.|Telefon|téléphone|My number is|our number:|reach us at|mobile"
_HARD_NEGATIVE_PREFIXES = "I will tell you|the hotel had|telling|we recall|a cellar of|a number of|it rose from|the cardinal"
_NON_PII_PREFIXES = (
    "order|invoice|SKU|Your order number is|my reference is|tracking no."
)
# Each template is (kind, formats, prefixes). The kind is None for negative examples.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        "***** [at] ****** [dot] ***|****.*****(at)*******.***|***## (AT) ***** (DOT) **",
        "|mail:|write to",
    ),
    (
        "ip",
        "2001:db8:~~~~:~~~::~~~~|fe80::~~~~:~~~~:~~~:~~~~|2001:db8::~|2001:db8:~~~~:~~:~:~~:~~~~:~~~~",
        "|host|IP",
    ),
    (
        "card",
        "37## ###### ####!|34############!|36##-######-###!",
        "|card|Amex:|paid with",
    ),
    (
        "card",
        "4###########!|4### #### #### ####|5###-####-####-####",
        "card number|Visa:|Karte",
    ),
    (
        "phone",
        "(%##) %##-####|%##-%##-####|%##.%##.####|1-%##-%##-####|0% ## ## ## ##|(0%#) #### ####",
        "|call|Tel.",
    ),
    (
        "phone",
        "%#########|%##-####|0%#/#######|0%### ######|%## ### ###|%## %## ####",
        _PHONE_PREFIXES,
    ),
    ("ssn", "%##-##-####", "|SSN|social security number"),
    ("ssn", "%########|%## ## ####", "SSN:|My SSN is|social security no."),
    (
        "iban",
        "DE?? #### #### #### #### ##|GB??BANK##############|FR?? #### #### #### #### #### ###",
        "|IBAN|account",
    ),
    (
        "iban",
        "BE?? #### #### ####|ES??####################|NL?? BANK #### #### ##",
        "|IBAN:|transfer to",
    ),
    (
        None,
        "##|###|####|######|%######|%########|%#########|1############|################|%#:##:##",
        "",
    ),
    (
        None,
        "%######|%########|%#########|% ### ###|%## ### ###|%## 000 000|%#00-%#00",
        _HARD_NEGATIVE_PREFIXES,
    ),
    (
        None,
        "20##-0%-1#|1#.0%.19##|0%/2#/20##|19##-20##|20##-1#-0% 1#:##|(19##) ##-###|##.######|### - ###",
        "|on",
    ),
    (
        None,
        "1 000 000|%# #00 000|%000000|20##-0%-1#|1#.0%.19##|19##-20##",
        _PHONE_PREFIXES,
    ),
    (
        None,
        "% ### ###|%## ### ###|%.###.###|%# ###.##|# # ## # ## #|## ## ## ##|20## 20## 20##",
        "|total|about",
    ),
    (
        None,
        "###-#######-#######|%#########|%##-###-####|%##-##-####|##############!|####-####",
        _NON_PII_PREFIXES,
    ),
    (
        None,
        "% ### ### (20##)|%## ### (19##)|%#(#) ###-###|%## (#) ##-##|(1%##-1%##)|%### (##.#)|%## (###)",
        "|vol.",
    ),
    (
        None,
        "%#.#### %#.####|#.## #.## #.##|#.###-#.###|0#.30-1#.00|%####-####|##-## ##-## ##-##|%# ###-%# ###",
        "",
    ),
    (
        None,
        "%### %### %###|19##. 20##|20##/20##|%###.##|%## - %###|20##0%1#|%## %## %## %##|%####.##",
        "|from|about",
    ),
    (
        None,
        "978-#-###-#####-#|978#########!|#-###-#####-#|#### #### #### #### #### ##",
        "|ISBN|tracking",
    ),
    (None, "##.#.%###.###|#.#.%###.#|#.##.###", "|version|build"),
    (None, "~~:~~:~~:~~:~~:~~|#:##:##|#:#:#|~~~::~~~", "|MAC|time"),
    (None, "AB##CDEF########|XK## #### #### ####|RM##################", "|part|code"),
)
_SUFFIXES = (" ", " ", ". ", ", ", "\n")
# Longer than the context window that a candidate's features use on either side.
_PASSAGE_CHARACTERS = 400


def inject_synthetic_pii(docs: DataFrame) -> DataFrame:
    """Insert one synthetic value between two words of each full ``text``, seeded by ``doc_id``.

    Returns ``doc_id``, the new ``text``, its ground-truth ``spans`` and the ``annotated`` range. That range covers only
    the injected value, because the rest of the document may contain real PII. Null text is treated as empty.
    """
    templates = [
        {"kind": kind, "formats": formats.split("|"), "leads": prefixes.split("|")}
        for kind, formats, prefixes in _EXAMPLE_TEMPLATES
    ]
    template_schema = (
        "array<struct<kind: string, formats: array<string>, leads: array<string>>>"
    )
    source_df = docs.select(
        col("doc_id").alias("id"), text_or_empty("text").alias("text")
    )
    head = expr(
        "substring_index(text, ' ', pmod(hash(id), regexp_count(text, ' ') + 2))"
    )
    templated_df = source_df.withColumns(
        {
            "family": _pick_by_hash(
                nested_literal(templates, template_schema), "family"
            ),
            "head": head,
        }
    )
    prefix = regexp_replace(
        concat(_pick_by_hash(col("family.leads"), "lead"), lit(" ")), "^ ", ""
    )
    parts_df = templated_df.select(
        "id",
        "family.kind",
        concat("head", expr("IF(head = '', '', ' ')"), prefix).alias("before"),
        let(
            _fill_pattern(_pick_by_hash(col("family.formats"), "format")),
            _with_check_digits,
        ).alias("value"),
        concat(
            _pick_by_hash(lit(list(_SUFFIXES)), "tail"),
            expr("ltrim(substr(text, length(head) + 1))"),
        ).alias("after"),
    )
    span_fields_sql = "'start', length(before), 'end', length(before) + length(value)"
    return parts_df.selectExpr(
        "id AS doc_id",
        "concat(before, value, after) AS text",
        f"IF(kind IS NULL, array(), array(named_struct('kind', kind, {span_fields_sql}))) AS spans",
        f"named_struct({span_fields_sql}) AS annotated",
    )


def generate_synthetic_examples(docs: DataFrame, count: int = 6000) -> DataFrame:
    """Generate ``count`` training examples by applying :func:`inject_synthetic_pii` to document passages.

    At most ``count`` documents are sampled by a hash of their id and text, and are reused round-robin if there are
    fewer. If there is no source text, the values are generated without document context.
    """
    hashed_df = docs.select("text", xxhash64("doc_id", "text").alias("draw"))
    passage_sql = f"substr(text, 1 + pmod(draw, greatest(length(text) - {_PASSAGE_CHARACTERS}, 1)), {_PASSAGE_CHARACTERS})"
    sample_df = bounded_sample(
        hashed_df.selectExpr("draw", f"{passage_sql} AS text"), "draw", count
    )
    passages = stage_with_count(
        sample_df.select(
            "text", (row_number().over(Window.orderBy("draw")) - 1).alias("turn")
        )
    )
    assignments_df = docs.sparkSession.range(0, count, 1, 4).selectExpr(
        "id AS doc_id", f"id % {passages.count or 1} AS turn"
    )
    return stage(
        inject_synthetic_pii(
            assignments_df.join(broadcast_if_small(*passages), "turn", "left")
        )
    )


def _pick_by_hash(options: Column, salt: str) -> Column:
    return options[pmod(xxhash64("id", lit(salt)), size(options))]


def _fill_pattern(pattern: Column) -> Column:
    wildcards = nested_literal(_WILDCARDS, "map<string, string>")

    def fill_wildcard(symbol: Column, position: Column) -> Column:
        options = split(coalesce(try_element_at(wildcards, symbol), symbol), "")
        return options[pmod(xxhash64("id", position), size(options))]

    return array_join(transform(split(pattern, ""), fill_wildcard), "")


def _with_check_digits(value: Column) -> Column:
    zeroed = translate(value, "!?", "00")
    with_luhn_digit = replace(
        value, lit("!"), ((10 - luhn_remainder(zeroed)) % 10).cast("string")
    )
    return replace(
        with_luhn_digit, lit("??"), format_string("%02d", 98 - iban_remainder(zeroed))
    )
