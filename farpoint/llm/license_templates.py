"""Standard license notice templates and patterns for license detection."""

from importlib.resources import files

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation, either version {} of the License"
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
# (SPDX identifier, qualifier before "General", version) for each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
)
# Creative Commons license variants and the full names of their abbreviated terms.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _expand_cc_terms(variant: str) -> str:
    return "-".join(_CC_TERMS[term] for term in variant.split("-"))


_NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache 2.0 License"),
    ("BSD", _BSD_GRANT),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("All-Rights-Reserved", "All rights reserved"),
    *(
        (spdx_id, _GNU_GRANT.format(qualifier, version))
        for spdx_id, qualifier, version in _GNU_LICENSES
    ),
    *(
        (
            spdx_id,
            f"Licensed under the GNU {qualifier}General Public License, version {version}",
        )
        for spdx_id, qualifier, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{variant}-4.0", f"Licensed under CC {variant} 4.0")
        for variant in _CC_VARIANTS
    ),
    *(
        (
            f"CC-{variant}-4.0",
            f"Creative Commons {_expand_cc_terms(variant)} 4.0 International License",
        )
        for variant in _CC_VARIANTS
    ),
)
_SPDX_IDENTIFIERS = sorted(
    {license_id for license_id, _ in _NOTICES} - {"BSD", "All-Rights-Reserved"}
)

# (license ID, standard notice or grant) pairs. The ID is the SPDX identifier where one exists.
TEMPLATES = (
    *_NOTICES,
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
)

# Keyword prefilter: matches every template, and therefore any text that preserves its wording.
CUE_REGEX = (
    r"licen[cs]e|rights\W+reserved|permission|redistribut|public\W+domain|creative\W+commons"
    r"|released\W+under|hereby\W+granted|unencumbered|mozilla|spdx|cc0|cc\W+by"
)

# Adding or removing one of these words, or any number, changes or invalidates a notice's license.
DECISIVE_WORDS = frozenset(
    "not never neither nor under without mit isc unlicense apache bsd mozilla mpl gpl lgpl agpl "
    "lesser library affero cc nc nd sa attribution noncommercial noderivatives sharealike".split()
)
# Phrases that negate a grant (immediately before it) or restrict it (within or immediately after).
NEGATION_REGEX = (
    r"\b(?:not|never|neither|nor|no\s+longer|formerly|previously|cannot|\w+n['’]t)\b"
)
RESTRICTION_REGEX = (
    r"\bnon\W?commercial|\b(?:not|no)\b(?:\W+\w+){0,4}\W+commercial"
    r"|\b(?:personal|educational|academic|research|evaluation|internal)\W+(?:use|purposes)\W+only"
)


def load_license_texts() -> list[tuple[str, str]]:
    """Return (license ID, full text) pairs, excluding any "how to apply" appendix."""
    paths = sorted(files(__package__).joinpath("license_texts").iterdir(), key=str)
    return [
        (
            path.name.removesuffix(".txt"),
            path.read_text("utf-8").partition("END OF TERMS")[0],
        )
        for path in paths
    ]
