"""Standard licence notice templates, by label.

Braces mark the licence name, which is required for a match. The rest of a template may match approximately.
"""

from collections.abc import Iterator
from itertools import product

# Phrases that identify a licence wherever their words appear consecutively, mapped to their labels.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licence names that follow "under the" or "under the terms of the".
_LICENSE_NAMES = {
    "agpl": "GNU Affero General Public License",
    "apache": "Apache License",
    "bsd": "BSD License",
    "epl": "Eclipse Public License",
    "gfdl": "GNU Free Documentation License",
    "gpl": "GNU General Public License",
    "isc": "ISC License",
    "lgpl": "GNU Lesser General Public License",
    "mit": "MIT License",
    "mpl": "Mozilla Public License",
}
# SPDX identifier prefixes, also used as licence labels.
_SPDX_LABELS = (*_LICENSE_NAMES, "cc0", "unlicense")
# Opening paragraphs of licences, and their recommended file headers.
_GNU_PARAGRAPH = (
    "is free software: you can redistribute it and/or modify it under the terms of the {{{}}} as published by the "
    "Free Software Foundation"
)
_NOTICE_PARAGRAPHS = (
    *(
        (label, _GNU_PARAGRAPH.format(_LICENSE_NAMES[label]))
        for label in ("agpl", "gpl", "lgpl")
    ),
    ("apache", "Licensed under the {Apache License}, Version 2.0"),
    ("apache", "under the {Apache 2.0} License"),
    ("apache", "{Apache License, Version 2.0}"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.{apache.org/licenses}/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in {source and binary forms}, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "bsd",
        "Redistribution and use in {source and binary forms}, with or without modification, are permitted",
    ),
    *(("bsd", f"{{BSD {clauses}-Clause License}}") for clauses in (2, 3)),
    ("cc0", "{CC0 1.0} Universal"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), {to deal in the Software} without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any {person obtaining a copy of this software}",
    ),
    ("mit", "{The MIT License (MIT)}"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
    ),
    (
        "unlicense",
        "This is free and {unencumbered software} released into the public domain",
    ),
)
# Optional Creative Commons conditions beyond attribution, mapped to their spelling variants.
_CC_COMMERCIAL_TERMS = {"": [""], "-nc": ["NonCommercial", "Non-Commercial"]}
_CC_ADAPTATION_TERMS = {
    "": [""],
    "-sa": ["ShareAlike", "Share Alike"],
    "-nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}


def _generate_notice_templates() -> Iterator[tuple[str, str]]:
    yield from _NOTICE_PARAGRAPHS
    for (label, name), prefix, spelling in product(
        _LICENSE_NAMES.items(), ("", "terms of the"), ("License", "Licence")
    ):
        yield label, f"under the {prefix} {{{name.replace('License', spelling)}}}"
    for label, article, version in product(
        ("agpl", "gpl", "lgpl"), ("", "the"), (2, 3)
    ):
        yield label, f"{{under {article} {label}v{version}}}"
    for label in _SPDX_LABELS:
        yield label, f"{{SPDX-License-Identifier: {label}}}"
    for commercial, adaptation in product(_CC_COMMERCIAL_TERMS, _CC_ADAPTATION_TERMS):
        code = f"by{commercial}{adaptation}"
        yield f"cc-{code}", f"{{CC {code}}}"
        yield f"cc-{code}", f"{{creativecommons.org/licenses/{code}}}"
        for conditions in product(
            _CC_COMMERCIAL_TERMS[commercial], _CC_ADAPTATION_TERMS[adaptation]
        ):
            yield f"cc-{code}", f"{{Creative Commons Attribution {' '.join(conditions)}}}"


TEMPLATES = tuple(_generate_notice_templates())
