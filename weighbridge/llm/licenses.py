"""Detect licence notices in text using only DataFrame functions.

A notice is detected by a key phrase, or by a block of text that contains nearly all tokens of one of its templates.
Tokens are word bigrams, and a block is only slightly longer than its template, so unrelated nearby words cannot
complete a match. Blocks are matched to templates with an exact set-similarity join (based on Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008): tokens are ordered by corpus frequency, only each template's
rarest tokens are indexed, and length and positional filters prune candidate pairs before verification.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from weighbridge.functions.arrays import evaluate_once
from weighbridge.llm.columns import ascii_lower, nested_literal, text_or_empty
from weighbridge.llm.license_notices import KEY_PHRASES, TEMPLATES
from weighbridge.sources.workspace import stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block allows one extra word for this many template tokens.
_TOKENS_PER_SPARE_WORD = 4
# Number of block start positions per batch. Bounds memory use for texts with many notices.
_STARTS_PER_BATCH = 256


class _Template(NamedTuple):
    """A parsed template with required tokens (``name``), minimum overlap (``needs``) and block length (``span``)."""

    label: str
    tokens: frozenset[str]
    name: frozenset[str]
    needs: int
    span: int

    @classmethod
    def parse(cls, label: str, text: str, min_percent: int) -> "_Template":
        tokens = _bigram_tokens(text)
        if not tokens:
            raise ValueError(f"A template needs at least two words, unlike {text!r}")
        name_tokens = frozenset(
            token
            for name in re.findall(r"\{(.*?)\}", text)
            for token in _bigram_tokens(name)
        )
        min_overlap = -(-len(set(tokens)) * min_percent // 100)
        return cls(
            label,
            frozenset(tokens),
            name_tokens,
            min_overlap,
            len(tokens) + len(tokens) // _TOKENS_PER_SPARE_WORD,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = KEY_PHRASES,
    min_percent: int = 80,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` (label, start word) and template ``matches`` for each row.

    A template's blocks start at every occurrence of one of its bigrams in the full text, and are 25% longer than the
    template. A match (label, start word, containment) is a block with at least ``min_percent`` of the template's
    distinct bigrams, including all those in braces. Changing one word affects two bigrams. If several templates match
    at one position, the largest overlap is selected, so ``CC BY-NC-SA`` is not also reported as ``CC BY-NC``. Ties are
    broken by containment and then label, both descending.

    Word positions are zero-based, and both arrays are sorted. Null and empty texts have no words or matches. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    if not templates or not phrases or not 0 < min_percent <= 100:
        raise ValueError(
            "A scan needs a template, a phrase, and a min_percent above 0 and at most 100"
        )
    parsed_templates = [
        _Template.parse(label, text, min_percent) for label, text in templates
    ]
    vocabulary = sorted(
        frozenset().union(*(template.tokens for template in parsed_templates))
    )

    words = regexp_extract_all(ascii_lower(text_or_empty("text")), lit(WORD_PATTERN), 0)
    doc_hits = stage(
        docs.select("doc_id", evaluate_once(words).alias("words")).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            array_sort(
                concat(
                    *(
                        _find_phrase_positions(phrase, label)
                        for phrase, label in phrases.items()
                    )
                )
            ).alias("phrases"),
            _find_token_hits(vocabulary).alias("hits"),
        )
    )
    token_counts = dict(
        doc_hits.select(explode("hits.token").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_rarity = sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
    matches = (
        _containment_join(doc_hits, parsed_templates, tokens_by_rarity)
        .groupBy("row", "word")
        .agg(F.max(struct("common", "containment", "label")).alias("best"))
        .groupBy("row")
        .agg(
            collect_list(struct("best.label", "word", "best.containment")).alias(
                "matches"
            )
        )
    )
    return doc_hits.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "phrases",
        array_sort(coalesce("matches", array())).alias("matches"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _bigram_tokens(text: str) -> list[str]:
    return list(map(" ".join, pairwise(_split_words(text))))


def _to_sql_list(tokens: Iterable[str]) -> str:
    """Format words or tokens as a SQL ``IN`` list. They cannot contain quotes or backslashes, so need no escaping."""
    return "(" + ", ".join(f"'{token}'" for token in sorted(set(tokens))) + ")"


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Find a phrase's start positions in ``words``. Only texts that contain its longest word are scanned."""
    words = col("words")
    phrase_words = _split_words(phrase)
    starts = F.filter(
        sequence(lit(0), size(words) - 1),
        lambda pos: (words[pos] == phrase_words[0])
        & (F.slice(words, pos + 1, len(phrase_words)) == lit(phrase_words)),
    )
    matches = transform(
        starts, lambda pos: struct(lit(label).alias("label"), pos.alias("word"))
    )
    return when(array_contains(words, max(phrase_words, key=len)), matches).otherwise(
        array()
    )


def _find_token_hits(vocabulary: Sequence[str]) -> Column:
    """Find each vocabulary ``token`` in ``words`` and its position ``at``. Other tokens cannot affect containment."""
    token_expr = "get(words, at) || ' ' || get(words, at + 1)"
    first_words = _to_sql_list(bigram.split(" ")[0] for bigram in vocabulary)
    in_vocabulary = f"get(words, at) IN {first_words} AND {token_expr} IN {_to_sql_list(vocabulary)}"
    return expr(
        f"transform(filter(sequence(0, size(words)), at -> {in_vocabulary}), at -> struct(at, {token_expr} AS token))"
    )


def _build_candidate_blocks(
    doc_hits: DataFrame, templates: Sequence[_Template], tokens_by_rarity: Sequence[str]
) -> DataFrame:
    """Build one block of sorted token ``ranks`` per hit and per ``span`` of the templates containing the hit's token.

    ``fewest`` is the smallest overlap required by any of those templates.
    """

    def get_block_specs(token: str) -> list[dict]:
        token_templates = sorted(
            (template for template in templates if token in template.tokens),
            key=lambda t: -t.needs,
        )
        return list(
            {
                t.span: {"span": t.span, "fewest": t.needs} for t in token_templates
            }.values()
        )

    token_order = nested_literal(tokens_by_rarity, "array<string>")
    hits = col("hits")
    block_specs = nested_literal(
        list(map(get_block_specs, tokens_by_rarity)),
        "array<array<struct<span: int, fewest: int>>>",
    )

    def rank_hit(hit: Column) -> Column:
        return struct(
            hit["at"].alias("at"),
            (array_position(token_order, hit["token"]) - 1).cast("int").alias("rank"),
        )

    def build_blocks_for_hit(start_hit: Column, hit_index: Column) -> Column:
        def build_block(spec: Column) -> Column:
            block_hits = F.filter(
                F.slice(hits, hit_index + 1, spec["span"]),
                lambda h: h["at"] < start_hit["at"] + spec["span"],
            )
            ranks = sort_array(array_distinct(block_hits["rank"]))
            return (
                spec.withField("word", start_hit["at"])
                .withField("opening", start_hit["rank"])
                .withField("ranks", ranks)
            )

        return transform(block_specs[start_hit["rank"]], build_block)

    slice_length = _STARTS_PER_BATCH + max(template.span for template in templates)
    batches_expr = f"transform(sequence(1, size(hits), {_STARTS_PER_BATCH}), first -> slice(hits, first, {slice_length}))"
    return (
        doc_hits.selectExpr("row", f"explode({batches_expr}) AS hits")
        .select("row", evaluate_once(transform(hits, rank_hit)).alias("hits"))
        .select(
            "row",
            inline(
                flatten(
                    transform(F.slice(hits, 1, _STARTS_PER_BATCH), build_blocks_for_hit)
                )
            ),
        )
    )


def _containment_join(
    doc_hits: DataFrame, templates: Sequence[_Template], tokens_by_rarity: Sequence[str]
) -> DataFrame:
    """Return all matching (block, template) pairs, with the number of shared tokens in ``common``.

    The index grows only with the template list, so it is broadcast and frequent tokens cannot skew the join.
    """
    rank_by_token = {token: rank for rank, token in enumerate(tokens_by_rarity)}
    template_rows = [
        t._asdict()
        | {
            "tokens": sorted(map(rank_by_token.get, t.tokens)),
            "name": sorted(map(rank_by_token.get, t.name)),
        }
        for t in templates
    ]
    templates_schema = "array<struct<label: string, tokens: array<int>, name: array<int>, needs: int, span: int>>"
    prefix_index = (
        doc_hits.sparkSession.range(0, 1, 1, 1)
        .select(inline(nested_literal(template_rows, templates_schema)))
        .selectExpr(
            "*",
            "posexplode(slice(tokens, 1, size(tokens) - needs + 1)) AS (indexed_at, rank)",
        )
    )
    prefix_ranks = (
        rank
        for row in template_rows
        for rank in row["tokens"][: len(row["tokens"]) - row["needs"] + 1]
    )
    candidate_docs = doc_hits.filter(
        f"exists(hits, hit -> hit.token IN {_to_sql_list(tokens_by_rarity[rank] for rank in prefix_ranks)})"
    )
    length_filter = "size(ranks) >= needs"
    positional_filter = "least(size(ranks) - at, size(tokens) - indexed_at) >= needs"
    return (
        _build_candidate_blocks(candidate_docs, templates, tokens_by_rarity)
        .filter("size(ranks) >= fewest")
        .selectExpr(
            "*", "posexplode(slice(ranks, 1, size(ranks) - fewest + 1)) AS (at, rank)"
        )
        .join(broadcast(prefix_index), ["rank", "span"])
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("common", size(array_intersect("ranks", "tokens")))
        .filter(
            "common >= needs AND array_contains(tokens, opening) AND size(array_except(name, ranks)) = 0"
        )
        .selectExpr(
            "row", "word", "label", "common", "common / size(tokens) AS containment"
        )
    )
