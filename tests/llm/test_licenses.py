import re
from functools import cache
from itertools import pairwise
from random import Random

import pytest

from tests.llm.corpus import (
    write_corpus_tables,
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import jobs
from weighbridge.llm.license_notices import KEY_PHRASES, TEMPLATES
from weighbridge.llm.licenses import WORD_PATTERN, scan_licenses
from weighbridge.llm.tables import read_table


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


@cache
def pairs_of(text: str) -> list[tuple[str, str]]:
    return list(pairwise(split_words(text)))


def naive_license_scan(
    text: str | None, templates=TEMPLATES, min_percent: int = 80
) -> tuple:
    words, best = split_words(text), {}
    phrase_matches = [
        (label, pos)
        for phrase, label in KEY_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    bigrams = list(pairwise(words))
    distinct_bigrams = set(bigrams)
    for label, template in templates:
        target, window_size = set(pairs_of(template)), len(pairs_of(template)) * 5 // 4
        name_bigrams = set(pairs_of(template.partition("{")[2].partition("}")[0]))
        for pos in (
            (pos for pos, bigram in enumerate(bigrams) if bigram in target)
            if target & distinct_bigrams
            else ()
        ):
            overlap = target.intersection(bigrams[pos : pos + window_size])
            if (
                100 * len(overlap) >= min_percent * len(target)
                and name_bigrams <= overlap
            ):
                best[pos] = max(
                    best.get(pos, ()), (len(overlap), len(overlap) / len(target), label)
                )
    return (
        len(words),
        sorted(phrase_matches),
        sorted((label, pos, score) for pos, (_, score, label) in best.items()),
    )


@pytest.mark.parametrize("min_percent", [50, 75, 100])
def test_candidate_filters_keep_all_template_matches(spark, min_percent):
    rng = Random(min_percent)

    def random_text(word_count: int) -> str:
        return " ".join(
            f"w{int(rng.paretovariate(0.5)) % 60}" for _ in range(word_count)
        )

    templates = [
        (f"t{i}", f"{random_text(rng.randint(2, 3 * i))} {{{random_text(2)}}}")
        for i in range(1, 13)
    ]
    texts = [
        *(random_text(rng.randint(0, 200)) for _ in range(150)),
        " ".join(text for _, text in templates * 9),
    ]
    expected = [
        (doc_id, *naive_license_scan(text, templates, min_percent))
        for doc_id, text in enumerate(texts)
    ]
    assert any(matches for *_, matches in expected)
    assert (
        collect_sorted_tuples(
            scan_licenses(documents(spark, texts), templates, min_percent=min_percent)
        )
        == expected
    )


def test_scan_handles_null_empty_duplicate_and_long_rows(spark):
    long_text = (
        f"{prose(1, 100_000)} Released under the MIT License. All rights reserved"
    )
    rows = [
        (None, "cc by"),
        (1, None),
        (2, ""),
        *[(3, "Licensed under the MIT License")] * 2,
        (4, long_text),
    ]
    assert collect_sorted_tuples(
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
    ) == [(doc_id, *naive_license_scan(text)) for doc_id, text in rows]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_labels_match_hand_computed_values(spark, tmp_path):
    texts = [
        "Licensed under CC BY-NC 4.0; ALL_RIGHTS\nreserved, cc by",
        "This is free, unencumbered software\nreleased into the public domain.",
        "cc é by, Écc by, general public licenses",
        None,
    ]
    assert collect_sorted_tuples(
        jobs.license_labels(
            spark, write_corpus_tables(tmp_path, documents=documents(spark, texts))
        )
    ) == [
        (0, 12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (1, 10, 0, None, None, "", "unlicense", 8 / 10),
        (2, 8, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_ignores_incidental_keywords_and_distinguishes_license_variants(
    spark, tmp_path
):
    gnu_notice = "is free software; you can redistribute it and/or\n * modify it under the terms of the GNU"
    expected = {
        "Licensed under the Apache License, Version 2.0. Wir arbeiten mit Daten.": "apache",
        "Licensed under CC BY 4.0 by Acme SA": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 License": "cc-by-nd",
        "SPDX-License-Identifier: Apache-2.0": "apache",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "Released under the GNU General Public License. Written at MIT.": "gpl",
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
        "Creative Commons Attribution Non-Commercial No Derivative Works": "cc-by-nc-nd",
        f"This library {gnu_notice} Lesser General Public License as published by the Free Software Foundation": "gpl,lgpl",
        f"This {gnu_notice.removesuffix('GNU')} Acme Licence as published by the Free Software Foundation": "",
        "Distributed under the terms of the new MIT Licence": "mit",
        "The MIT License (MIT)": "mit",
        "Licensed under the BSD 3-Clause License, or under GPLv3": "bsd,gpl",
        "The MIT campus is under the license of the city": "",
    }
    result = jobs.license_labels(
        spark, write_corpus_tables(tmp_path, documents=documents(spark, expected))
    )
    assert (
        dict(
            zip(
                expected,
                (
                    label
                    for _, label in collect_sorted_tuples(result, "doc_id", "labels")
                ),
            )
        )
        == expected
    )


def test_added_labels_match_notices_in_large_sample(spark, data_root):
    notices = {
        "apache": "the Apache License",
        "cc-by-nc": "CC BY-NC",
        "mit": "the MIT License",
    }
    data_dir = str(data_root / "sf0.1")
    result = jobs.license_labels(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    for text, base_labels, labels in collect_sorted_tuples(
        result, "text", "base_labels", "labels"
    ):
        added = set(labels.split(",")) - {"", *base_labels.split(",")}
        assert added == {
            label
            for label, notice in notices.items()
            if set(pairs_of(notice)) <= license_name_bigrams(text)
        }, text


def license_name_bigrams(text: str) -> set[tuple[str, str]]:
    return (
        set(pairwise(split_words(text)))
        if re.search("license|by-nc", text.lower())
        else set()
    )


def test_scan_matches_naive_scan_on_sample_corpus(spark, sample):
    docs = read_table(spark, sample, "documents")
    expected = [
        (doc_id, *naive_license_scan(text))
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
    ]
    assert collect_sorted_tuples(scan_licenses(docs)) == expected
