"""Default license texts and notices for the license scanner."""

from __future__ import annotations

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)
# Template kinds: a grant of rights, a reference to a license by name, or a rights-reserved notice.
GRANT = "grant"
NAME = "name"
RESERVATION = "reservation"


class LicenseTemplate(NamedTuple):
    """A text passage that identifies a license. Matching ignores case and punctuation.

    For the heading of a long license, ``extent`` is the approximate word count of the full license text.
    """

    license: str
    category: str
    text: str
    kind: str = GRANT
    extent: int = 0


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifiers by category. LGPL and GFDL cover all versions of those licenses.
LICENSES_BY_CATEGORY = {
    "public-domain": "CC0-1.0 Unlicense",
    "permissive": "MIT Apache-2.0 BSD-2-Clause BSD-3-Clause ISC CC-BY-4.0",
    "copyleft": "CC-BY-SA-4.0 MPL-1.1 MPL-2.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL AGPL-3.0 GFDL",
    "non-commercial": "CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0",
    "proprietary": ALL_RIGHTS_RESERVED,
}

# Names commonly used to refer to each license.
LICENSE_NAMES = {
    "CC0-1.0": ("CC0 1.0 Universal",),
    "MIT": ("under the MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "apache.org/licenses/LICENSE-2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "AGPL-3.0": ("GNU Affero General Public License",),
    "GFDL": ("GNU Free Documentation License",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

RIGHTS_RESERVED_NOTICES = (
    "All rights reserved",
    "No part of this publication may be reproduced",
)

# Clauses of the published BSD licenses, and the standard GNU license notice.
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:"""
BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
BSD_NO_ENDORSEMENT = """be used to endorse or promote products derived from this software without specific prior
    written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GNU_NOTICE = """under the terms of the GNU {} Public License as published by the Free Software Foundation; either
    version {} of the License"""

# Grant clauses for short licenses, and standard notices for long ones.
LICENSE_GRANTS = {
    "CC0-1.0": (
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    ),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    "BSD-2-Clause": (BSD_GRANT, f"{BSD_GRANT} {BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    "BSD-3-Clause": (
        BSD_NO_ENDORSEMENT,
        f"{BSD_GRANT} {BSD_CONDITIONS} {BSD_NO_ENDORSEMENT}",
        f"{BSD_GRANT} {BSD_CONDITIONS} {BSD_NO_ENDORSEMENT} {BSD_DISCLAIMER}",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "GPL-1.0": (GNU_NOTICE.format("General", 1),),
    "GPL-2.0": (GNU_NOTICE.format("General", 2),),
    "GPL-3.0": (GNU_NOTICE.format("General", 3),),
    "LGPL": (
        GNU_NOTICE.format("Library General", 2),
        GNU_NOTICE.format("Lesser General", 2.1),
        GNU_NOTICE.format("Lesser General", 3),
    ),
    "AGPL-3.0": (GNU_NOTICE.format("Affero General", 3),),
}

# Headings of long licenses, each with the word count of the full text, rounded up.
LICENSE_HEADINGS = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004", 1_620),
    (
        "MPL-1.1",
        "Mozilla Public License Version 1.1. 1. Definitions. 1.0.1. Commercial Use means",
        3_800,
    ),
    (
        "MPL-2.0",
        "Mozilla Public License Version 2.0. 1. Definitions 1.1. Contributor means",
        2_440,
    ),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989", 2_090),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991", 3_000),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007", 5_710),
    ("LGPL", "GNU Library General Public License Version 2, June 1991", 4_220),
    ("LGPL", "GNU Lesser General Public License Version 2.1, February 1999", 4_430),
    ("LGPL", "GNU Lesser General Public License Version 3, 29 June 2007", 1_250),
    (
        "AGPL-3.0",
        "GNU Affero General Public License Version 3, 19 November 2007",
        5_600,
    ),
    ("GFDL", "GNU Free Documentation License Version 1.2, November 2002", 3_340),
    ("GFDL", "GNU Free Documentation License Version 1.3, 3 November 2008", 3_760),
)

_CATEGORY_BY_LICENSE = {
    name: category
    for category, names in LICENSES_BY_CATEGORY.items()
    for name in names.split()
}

TEMPLATES = (
    *(
        LicenseTemplate(name, category, f"SPDX-License-Identifier: {name}")
        for name, category in _CATEGORY_BY_LICENSE.items()
    ),
    *(
        LicenseTemplate(name, _CATEGORY_BY_LICENSE[name], text)
        for name, texts in LICENSE_GRANTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(name, _CATEGORY_BY_LICENSE[name], text, GRANT, extent)
        for name, text, extent in LICENSE_HEADINGS
    ),
    *(
        LicenseTemplate(name, _CATEGORY_BY_LICENSE[name], text, NAME)
        for name, texts in LICENSE_NAMES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(
            ALL_RIGHTS_RESERVED,
            _CATEGORY_BY_LICENSE[ALL_RIGHTS_RESERVED],
            text,
            RESERVATION,
        )
        for text in RIGHTS_RESERVED_NOTICES
    ),
)
