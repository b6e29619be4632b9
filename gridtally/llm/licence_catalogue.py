"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

The sentences come from standard licence texts and notices. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentence ids to a licence. An id ending in ``?`` is optional.

    A ``fallback`` rule applies only if no earlier rule matched the text.
    """

    licence: str
    usage: str
    sentences: str
    fallback: bool = False


class Catalogue(NamedTuple):
    """Keywords, patterns and rules that configure a licence scan.

    Only sentences containing one of ``keywords`` or ``hints`` are scanned. They are normalised using ``spellings``
    and then searched for each pattern, with pattern order breaking ties between matches at the same position. An
    unmatched sentence is reported as unknown only if it contains a keyword.
    """

    keywords: tuple[str, ...]
    hints: tuple[str, ...]
    spellings: dict[str, str]
    sentences: dict[str, str]
    rules: tuple[Rule, ...]


# These mark a sentence as licence-related even if it matches no known pattern.
_KEYWORDS = ("copyright", "licenc", "licens", "redistribut", "warranty", "©")

# Prefilter terms that cover every known sentence without a keyword. They are also common in ordinary prose.
_HINTS = (
    "apache",
    "bsd",
    "cc by",
    "cc-by",
    "cc0",
    "commons",
    "domain",
    "gpl",
    "liable",
    "permission",
    "reserved",
)

_SPELLINGS = {
    "licenc(e|ing)": "licens$1",
    "(?:gnu )?(?:lesser|library) general public license": "lgpl",
    "(?:gnu )?affero general public license": "agpl",
    "(?:gnu )?general public license": "gpl",
    "gnu ([al]?gpl)": "$1",
    "mozilla public license": "mpl",
    "creative commons": "cc",
    "cc zero": "cc0",
    "attribution": "by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:ative)?s": "nd",
    r"(?: version | v ?|(?<=gpl)v)(\d)": " $1",
    r"(\d)\.0\b": "$1",
}

_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not )(?<!not be )(?<!never )(?<!no longer )"
    r"(?:licensed|released|distributed|published|available|provided|modify it)(?: to you)? under"
    r"|subject to|governed by|spdx license identifier|^license)"
    r"(?: (?:the|an?|terms|and|conditions|of))*"
)

_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_USAGES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}

# Matches a licence name and any text allowed between it and the version number.
_VERSION_PREFIX_PATTERN = "(?:[al]?gpl|mpl|apache|cc by|nc|sa|nd)(?: license| as published by the free software foundation| either)*"

_SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?\d{4}",
    "AllRights": "all rights reserved",
    "PublicDomain": r"(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "MITPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MITNotice": "the above copyright notice and this permission notice shall be included",
    "ISCPermission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "BSDPreamble": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSDSource": "redistributions of source code must retain",
    "BSDBinary": "redistributions in binary form must reproduce",
    "BSDEndorsement": "be used to endorse or promote products derived from this software",
    "AsIs": "(?:provided .{0,80}|distributed on an )as is",
    "NoWarranty": "but without any warranty",
    "NoLiability": "in no event shall .{0,80}be liable",
    "ApacheCompliance": "may not use this file except in compliance with the license",
    "SeeLicence": "(?:obtain|received) a copy of the (?:license|[al]?gpl)|see the (?:license|[al]?gpl)",
    "Apache": f"{_LICENSED_UNDER_PATTERN} apache",
    "MIT": f"{_LICENSED_UNDER_PATTERN} mit",
    "ISC": f"{_LICENSED_UNDER_PATTERN} isc",
    "BSD2": f"{_LICENSED_UNDER_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD3": f"{_LICENSED_UNDER_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "MPL": f"{_LICENSED_UNDER_PATTERN} mpl",
    "CC0": f"{_LICENSED_UNDER_PATTERN} cc0",
    **{name: f"{_LICENSED_UNDER_PATTERN} {name.lower()}" for name in _GNU_VERSIONS},
    **{
        terms: rf"{_LICENSED_UNDER_PATTERN} cc {terms.lower().replace('-', ' ')}(?! (?:nc|sa|nd)\b)"
        for terms in _CC_USAGES
    },
    **{
        f"V{version}": rf"{_VERSION_PREFIX_PATTERN} \Q{version.removesuffix('.0')}\E(?!\.)"
        for version in ("2.0", "2.1", "2.5", "3.0", "4.0")
    },
    "OrLater": "or (?:at your option )?(?:any )?later",
}

_RULES = (
    Rule(
        "BSD-3-Clause", "permissive", "BSDPreamble BSDSource BSDBinary BSDEndorsement"
    ),
    Rule("BSD-2-Clause", "permissive", "BSDPreamble BSDSource BSDBinary"),
    Rule("MIT", "permissive", "MITPermission MITNotice AsIs? NoLiability?"),
    Rule("MIT-0", "permissive", "MITPermission AsIs NoLiability?"),
    Rule("ISC", "permissive", "ISCPermission AsIs? NoLiability?"),
    Rule("Apache-2.0", "permissive", "Apache V2.0 ApacheCompliance?"),
    Rule("Apache", "permissive", "Apache"),
    Rule("MIT", "permissive", "MIT"),
    Rule("ISC", "permissive", "ISC"),
    Rule("BSD-2-Clause", "permissive", "BSD2"),
    Rule("BSD-3-Clause", "permissive", "BSD3"),
    Rule("MPL-2.0", "copyleft", "MPL V2.0"),
    Rule("MPL", "copyleft", "MPL"),
    *(
        Rule(f"{name}-{version}-{scope}", "copyleft", f"{name} V{version} {sentence}")
        for name, versions in _GNU_VERSIONS.items()
        for version in versions
        for scope, sentence in (("or-later", "OrLater"), ("only", ""))
    ),
    *(Rule(name, "copyleft", name) for name in _GNU_VERSIONS),
    *(
        Rule(f"CC-{terms}-{version}", usage, f"{terms} V{version}")
        for terms, usage in _CC_USAGES.items()
        for version in _CC_VERSIONS
    ),
    *(Rule(f"CC-{terms}", usage, terms) for terms, usage in _CC_USAGES.items()),
    Rule("CC0-1.0", "public_domain", "CC0"),
    Rule("LicenseRef-Public-Domain", "public_domain", "PublicDomain"),
    Rule("LicenseRef-All-Rights-Reserved", "proprietary", "AllRights", fallback=True),
)

COMMON_LICENCES = Catalogue(_KEYWORDS, _HINTS, _SPELLINGS, _SENTENCE_PATTERNS, _RULES)
