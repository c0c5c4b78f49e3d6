"""Candidate PII span detection and format and context feature extraction, using only column expressions.

The generators deliberately favour recall, and their spans can overlap. All patterns run in linear time without
recursion, so a megabyte of digits or letters cannot cause catastrophic backtracking or a stack overflow.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from weighbridge.llm.columns import let, prefix_scan

# Whole-word context cues that precede each kind of PII, plus negative cues and units that indicate non-PII numbers.
_POSSESSIVE_NUMBER_PATTERN = "(?:my|our|your|his|her|their|meine|mon|mi) (?:new |home |work )?(?:number|nummer|num[eé]ro|número)"
CUES = {
    "email": "e?mail|contact|write|reach",
    "ip": "ip|ipv6|host|client|server|address|from",
    "card": "cards?|visa|mastercard|amex|diners|karte|kreditkarte|carte|tarjeta|paid",
    "phone": f"t[eé]l|t[eé]l[eé]phone|tel[eé]fono?|phone|call|ring|mobile|cell|fax|dial|whatsapp|reach|{_POSSESSIVE_NUMBER_PATTERN}",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta|transfer",
}
KINDS = tuple(CUES)
_NEGATIVE_CUES = "order|invoice|isbn|version|build|sku|serial|part|ref|reference|tracking|total|price|page|score|time|mac|doi|code"
_UNITS = "%|km|kg|mb|gb|tons|bytes|people|views|times|years|miles|usd|eur|euros|dollars|am|pm"
_COUNT_FEATURE_PATTERNS = ("[0-9]+", "[A-Za-z]", " ", "-", r"\.", "/", ":", r"\(")
_CONTEXT_CHARACTERS = 28


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def luhn_remainder(value: Column) -> Column:
    """Compute the Luhn checksum of the digits in a string. A valid card number returns 0."""
    reversed_digits = reverse(_extract_matches(value, "[0-9]"))
    weighted = transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (i % 2 + 1)
    )
    return aggregate(
        weighted, lit(0), lambda acc, term: (acc + term + (term > 9).cast("int")) % 10
    )


def iban_remainder(value: Column) -> Column:
    """Compute the ISO 7064 checksum of the uppercase letters and digits in a string. A valid IBAN returns 1."""
    rotated = _extract_matches(
        concat(substr(value, lit(5)), left(value, lit(4))), "[0-9A-Z]"
    )
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & (luhn_remainder(value) == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


class CandidateGenerator(NamedTuple):
    """A regex that finds candidates for one kind of PII.

    ``needs`` is a cheaper prefilter pattern that every match contains. ``certain`` is an optional validator that
    confirms a match as PII.
    """

    kind: str
    pattern: str
    needs: str
    certain: Callable[[Column], Column] | None = None


_ALONE = "(?<![0-9A-Za-z])"
_ENDS = "(?![0-9A-Za-z])"
_DIGIT = "[0-9]"
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r" ?[\[(](?i:dot)[\])] ?"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGIT, _is_ip
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", _DIGIT, _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _DIGIT, _is_phone),
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART}{_AT}[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z0-9-]++)++",
        r"[\[(](?i:at)",
    ),
    CandidateGenerator(
        "ip",
        "(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}" + _ENDS,
        ":[0-9A-Fa-f]",
    ),
    CandidateGenerator(
        "phone", _ALONE + r"\(?[0-9][ ()./0-9-]{5,16}[0-9]" + _ENDS, _DIGIT
    ),
    CandidateGenerator(
        "ssn", _ALONE + "[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}" + _ENDS, _DIGIT
    ),
    CandidateGenerator(
        "iban",
        _ALONE + "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?" + _ENDS,
        _DIGIT,
    ),
)


def candidates(text: Column) -> Column:
    """Return all generators' matches with ``kind``, ``start`` and ``end`` (in code points), ``certain`` and context."""
    prefilters = list(
        dict.fromkeys(generator.needs for generator in CANDIDATE_GENERATORS)
    )

    def find_matches(generator: CandidateGenerator, prefilter_hits: Column) -> Column:
        def build_match_struct(values: Column) -> Column:
            validator = generator.certain or (lambda _: lit(False))
            return struct(
                lit(generator.kind).alias("kind"),
                values.alias("values"),
                transform(values, lambda value: validator(value)).alias("certain"),
                when(size(values) > 0, split(text, generator.pattern)).alias("gaps"),
            )

        return when(
            prefilter_hits[prefilters.index(generator.needs)],
            let(_extract_matches(text, generator.pattern), build_match_struct),
        )

    matches = let(
        array(*map(text.rlike, prefilters)),
        lambda hits: array(
            *(find_matches(generator, hits) for generator in CANDIDATE_GENERATORS)
        ),
    )
    return flatten(
        transform(
            F.filter(matches, lambda found: found["gaps"].isNotNull()),
            _matches_to_spans,
        )
    )


def _matches_to_spans(found: Column) -> Column:
    """Convert matches to spans. Gaps and matches alternate, so the offsets are prefix sums of their lengths."""
    values, gaps = found["values"], found["gaps"]
    end_offsets = prefix_scan(
        transform(values, lambda value, i: length(gaps[i]) + length(value)), add
    )
    return transform(
        end_offsets,
        lambda end, i: struct(
            found["kind"].alias("kind"),
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            found["certain"][i].alias("certain"),
            values[i].alias("value"),
            substr(gaps[i], lit(-_CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
        ),
    )


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as ``array<double>``."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    # A full-length context window may start mid-word, so its start does not count as a word boundary.
    word_boundary = rf"(?iU)\b(?!(?s:.){{{_CONTEXT_CHARACTERS}}})"
    has_matching_cue = coalesce(
        *(
            when(kind == name, before.rlike(rf"{word_boundary}(?:{cue})\b"))
            for name, cue in CUES.items()
        )
    )
    format_features = [
        *(kind == name for name in KINDS),
        length(value),
        length(_extract_digits(value)),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS),
        *(
            length(regexp_extract(string_col, "[0-9]+", 0))
            for string_col in (value, reverse(value))
        ),
        value.rlike(r"^\(?0"),
        value.rlike(r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3}){1,5}$"),
        value.endswith("000"),
        value.contains("(") != value.contains(")"),
        value.rlike(r"(?<![0-9])(?:1[6-9]|20)[0-9]{2}(?![0-9])"),
        value.contains("::"),
        value.rlike(
            r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)"
        ),
        when(kind == "iban", iban_remainder(value) == 1).otherwise(
            (kind == "card") & (luhn_remainder(value) == 0)
        ),
    ]
    context_features = [
        has_matching_cue,
        before.rlike(
            rf"{word_boundary}(?:{_NEGATIVE_CUES})s?\b\W*+(?:\w++\W*+){{0,2}}$"
        ),
        before.rlike(r"(?:[+#$€£]|[0-9A-Z][ ()./:-]{1,2})$"),
        after.rlike("^[ .,/:-][0-9]"),
        after.rlike(rf"(?i)^ ?(?:{_UNITS})(?!\w)"),
    ]
    return array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )
