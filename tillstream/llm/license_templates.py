"""Text templates for detecting declarations of common public licenses."""

from typing import NamedTuple

# License categories, from most to least permissive. "reserved" grants no rights.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "reserved")


class LicenseTemplate(NamedTuple):
    """Reference text for one form of a license declaration."""

    license: str
    category: str
    text: str


# Maps each SPDX identifier to the license's category and common names.
_LICENSES = {
    "CC0-1.0": ("public-domain", "CC0 1.0"),
    "Unlicense": ("public-domain", "Unlicense"),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "3-Clause BSD License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPL 2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPL 3"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPL 2.1",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPL 3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPL 3"),
}

# Creative Commons variants as (abbreviation, category, full name).
_CREATIVE_COMMONS_VARIANTS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)
_LICENSES |= {
    f"CC-{abbr}-{version}": (
        category,
        f"CC {abbr} {version}",
        f"Creative Commons {name} {version}",
    )
    for abbr, category, name in _CREATIVE_COMMONS_VARIANTS
    for version in ("3.0", "4.0")
}

# Standard license notices, or the full text for short licenses.
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
    {}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_NOTICES = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "BSD-2-Clause": _BSD_CONDITIONS.format(""),
    "BSD-3-Clause": _BSD_CONDITIONS.format(_BSD_THIRD_CLAUSE),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    """,
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
}


def _wordings(license_id: str, names: list[str]) -> list[str]:
    prefixes = ("Licensed under the", "Licensed under the terms of the")
    grants = [f"{prefix} {name}" for name in names for prefix in prefixes]
    notices = [_NOTICES[license_id]] if license_id in _NOTICES else []
    return [*grants, f"SPDX-License-Identifier: {license_id}", *notices]


TEMPLATES = (
    *(
        LicenseTemplate(license_id, category, text)
        for license_id, (category, *names) in _LICENSES.items()
        for text in _wordings(license_id, names)
    ),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
)

# Words that identify a license or negate a term. A match must not insert, delete or replace one.
DISTINGUISHING_WORDS = frozenset("""
    mit isc bsd apache mozilla mpl eclipse epl general gpl lesser lgpl affero agpl unlicense
    cc commons attribution sa sharealike share nd noderivatives derivatives nc noncommercial
    commercial under spdx all rights reserved no non not neither nor never without only except
    """.split())

# Matches keywords that may indicate a license declaration. Valid as both a Java and a Python regex.
CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\s+reserved|permission|redistribut|warrant|public\s+domain"
    r"|creative\s+commons|gpl|\bmpl\b|\bcc[ -]?(?:by|0)"
)
