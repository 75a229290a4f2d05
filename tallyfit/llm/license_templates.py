"""Default license detection templates, covering license names and standard notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies the license ``label``.

    A passage matches if it contains at least ``min_coverage`` of the words in ``text`` near their expected positions,
    and all ``key_phrases`` verbatim. ``relevance`` is the confidence that a full match grants that license.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.8
    relevance: float = 1.0


def exact_phrase_template(
    label: str, phrase: str, relevance: float = 0.5
) -> LicenseTemplate:
    """Build a template that requires an exact phrase match."""
    return LicenseTemplate(
        phrase, label, phrase, (phrase,), min_coverage=1.0, relevance=relevance
    )


FAMILY_NAME_TEMPLATES = (
    exact_phrase_template("mit", "mit license"),
    exact_phrase_template("apache", "apache license"),
    exact_phrase_template("gpl", "general public license"),
)

# Opening text of the standard file headers published by the license stewards.
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "MIT permission notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "Apache 2.0 header",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("apache license version 2.0",),
    ),
    LicenseTemplate(
        "BSD conditions",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "ISC permission notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "MPL 2.0 header",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "Unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "MIT grant", "mit", "Licensed under the MIT License", ("under the mit license",)
    ),
    LicenseTemplate(
        "Apache 2.0 grant",
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    exact_phrase_template("all-rights-reserved", "all rights reserved"),
)

# GNU licenses and their versions, Creative Commons variants, and common SPDX identifiers.
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_SPDX_IDS = "agpl-3.0 apache-2.0 bsd-2-clause bsd-3-clause cc0-1.0 gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0 mit mpl-2.0"


def _gnu_templates(family: str, title: str, version: str) -> list[LicenseTemplate]:
    label = f"{family}-{float(version)}"
    key_phrases = (title, f"version {version}")
    header = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free "
        f"Software Foundation, either version {version} of the License"
    )
    grant = f"licensed under the {title}, version {version}"
    return [
        LicenseTemplate(f"{label} header", label, header, key_phrases),
        LicenseTemplate(f"{label} grant", label, grant, key_phrases),
    ]


STANDARD_TEMPLATES = (
    *FAMILY_NAME_TEMPLATES,
    *_NOTICE_TEMPLATES,
    *(
        template
        for family, title, versions in _GNU_LICENSES
        for v in versions
        for template in _gnu_templates(family, title, v)
    ),
    *(
        exact_phrase_template(f"cc-{terms}-{v}", f"CC {terms} {v}", 1.0)
        for terms in _CREATIVE_COMMONS_VARIANTS
        for v in ("2.0", "3.0", "4.0")
    ),
    *(
        exact_phrase_template(label, f"SPDX-License-Identifier: {label}", 1.0)
        for label in _SPDX_IDS.split()
    ),
)
