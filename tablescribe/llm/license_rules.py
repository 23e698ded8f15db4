"""Reference data for the licence scanner: legal keywords, normalisation rules, sentence patterns and licence rules."""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence's SPDX id, its family, and the ordered, space-separated sentence ids that identify it."""

    license: str
    family: str
    sentences: str


# Ordered from most to least restrictive.
LICENSE_FAMILIES = (
    "proprietary",
    "restricted",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Prefilter: sentences that contain none of these keywords are treated as unrelated to licensing.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "distribut",
    "warrant",
    "advertising",
    "public domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "under mit",
)

# Regex replacements applied in order to a lower-case sentence. The result contains only words and version numbers,
# with one space around each.
NORMALISATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"licence", "license"),
    (r"(?<=[0-9])\+", " or later "),
    (r"(?:[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9]))++", " "),
    (r"(?:(?<= )(?:version|ver|v)|(?<=pl)v?) ?(?=[0-9])", " "),
    (r"(?<=[0-9])\.0(?= )", ""),
    (r" (?:the|an?|gnu|international|unported|universal)(?= )", ""),
    (r"  ++", " "),
    (r" terms (?:and conditions )?of ", " "),
    (
        r" (?:released|distributed|published|provided|offered|shared|available) under ",
        " licensed under ",
    ),
    (r" (?:governed by|covered by|spdx license identifier) ", " licensed under "),
    (r" general public license ", " gpl "),
    (r" (?:lesser|library) gpl ", " lgpl "),
    (r" affero gpl ", " agpl "),
    (r" mozilla public license ", " mpl "),
    (r" eclipse public license ", " epl "),
    (r" as published by free software foundation(?: either)? ", " "),
    (
        r"(?: of license)? or(?: at your option)?(?: any)? (?:later|newer)(?: version)? ",
        " or later ",
    ),
    (
        r" (?:creative commons(?: license)?|(?:https? )?(?:www )?creativecommons org licenses)(?: cc)? ",
        " cc ",
    ),
    (r" cc attribution ", " cc by "),
    (r" non ?commercial ", " nc "),
    (r" share ?alike ", " sa "),
    (r" no ?deriv(?:s|atives|ative works) ", " nd "),
)

_GNU_LICENSES = {
    "AGPL": ("copyleft", "3.0"),
    "GPL": ("copyleft", "1.0 2.0 3.0"),
    "LGPL": ("weak_copyleft", "2.0 2.1 3.0"),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each licence that a single sentence can grant by name to its family and a regex for its normalised name."""
    licenses = {
        "MIT": ("permissive", "mit|expat"),
        "Apache-2.0": ("permissive", "apache (?:software )?(?:license )?2"),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
        "BSD-3-Clause": (
            "permissive",
            "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
        ),
        "ISC": ("permissive", "isc"),
        "Zlib": ("permissive", "zlib"),
        "BSL-1.0": ("permissive", "boost software license|bsl 1"),
        "MPL-1.1": ("weak_copyleft", r"mpl 1\.1"),
        "MPL-2.0": ("weak_copyleft", "mpl 2"),
        "EPL-1.0": ("weak_copyleft", "epl 1"),
        "EPL-2.0": ("weak_copyleft", "epl 2"),
        "CC0-1.0": ("public_domain", "(?:cc )?cc0|cc zero"),
        "Unlicense": ("public_domain", "unlicense"),
    }
    for name, (family, versions) in _GNU_LICENSES.items():
        for version in versions.split():
            name_pattern = f"(?:{name.lower()} (?:license )?{_version_pattern(version)}|{_version_pattern(version)} of {name.lower()})"
            licenses[f"{name}-{version}-or-later"] = (
                family,
                f"{name_pattern} or later",
            )
            licenses[f"{name}-{version}-only"] = (
                family,
                f"{name_pattern}(?! or later)",
            )
        licenses[f"LicenseRef-{name}"] = (
            family,
            f"{name.lower()}(?! (?:license )?[0-9])",
        )
    for terms, family in _CREATIVE_COMMONS_LICENSES.items():
        name_pattern = f"cc {terms.lower().replace('-', ' ')}"
        for version in ("2.0", "2.5", "3.0", "4.0"):
            licenses[f"CC-{terms}-{version}"] = (
                family,
                f"{name_pattern} (?:license )?{_version_pattern(version)}",
            )
        licenses[f"LicenseRef-CC-{terms}"] = (
            family,
            f"{name_pattern}(?! (?:nc|nd|sa) | (?:license )?[0-9])",
        )
    return licenses


_NAMED_LICENSES = _build_named_licenses()
_GRANT_PATTERN = (
    "(?<! not )(?<! never )(?<! no longer )"
    "(?:licensed under|(?:modify|use|redistribute) it under|is subject to|license)"
    "(?: either)?(?:(?: [a-z0-9.]+){1,5}? (?:or|and)(?: under)?)?"
)

# Regexes over normalised text, keyed by sentence id. The long ones match the start of sentences in the licence texts.
SENTENCE_PATTERNS = {
    "Copyright": "copyright (?:19|20)[0-9]{2}",
    "AllRightsReserved": "all rights reserved",
    "SeeLicense": "see (?:file )?(?:license|copying)|obtain copy of license|should have received copy of",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining copy of this software",
    "MitNotice": "above copyright notice and this permission notice(?: including next paragraph)? shall be included",
    "BsdPreamble": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain(?: above)? copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce(?: above)? copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "IscPermission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "IscNotice": "provided that above copyright notice and this permission notice appear in all copies",
    "ZlibPermission": "permission is granted to anyone to use this software for any purpose including commercial",
    "UnlicenseRelease": "this is free and unencumbered software",
    "PublicDomain": "(?<! not )(?:released|placed|dedicated|is) (?:in|into|to) public domain",
    "AsIs": "software is provided(?: [a-z0-9]+){0,8}? as is",
    **{
        f"Grant:{license_id}": f"{_GRANT_PATTERN} (?:{name_pattern})"
        for license_id, (_, name_pattern) in _NAMED_LICENSES.items()
    },
}

# Sentences that can appear anywhere without affecting rule matching.
FILLER_SENTENCE_IDS = ("Copyright", "AllRightsReserved")
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", "proprietary", "AllRightsReserved"
)

# Order matters: each rule must precede any rule that would match part of its sentence sequence.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdPreamble BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdPreamble BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdPreamble BsdSource BsdBinary AsIs"),
    LicenseRule("MIT", "permissive", "MitPermission MitNotice"),
    LicenseRule("MIT-0", "permissive", "MitPermission AsIs"),
    LicenseRule("ISC", "permissive", "IscPermission IscNotice"),
    LicenseRule("0BSD", "permissive", "IscPermission AsIs"),
    LicenseRule("Zlib", "permissive", "AsIs ZlibPermission"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseRelease PublicDomain"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "PublicDomain"),
    *(
        LicenseRule(license_id, family, f"Grant:{license_id}")
        for license_id, (family, _) in _NAMED_LICENSES.items()
    ),
)
