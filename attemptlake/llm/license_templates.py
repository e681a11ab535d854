"""Text templates matched by the license scanner, labeled with their SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED = CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license's text or notice."""

    license: str
    category: str
    wording: str


# The published texts and standard headers of the licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

_CREATIVE_COMMONS = [
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
]


def _build_templates(spdx_id: str, category: str, *texts: str) -> list[LicenseTemplate]:
    tag = f"SPDX-License-Identifier: {spdx_id}"
    return [LicenseTemplate(spdx_id, category, text) for text in (*texts, tag)]


TEMPLATES = (
    *_build_templates("MIT", PERMISSIVE, _MIT, "under the MIT License"),
    *_build_templates("ISC", PERMISSIVE, _ISC, "under the ISC License"),
    *_build_templates(
        "BSD-2-Clause", PERMISSIVE, _BSD_CONDITIONS, "BSD 2-Clause License"
    ),
    *_build_templates(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_CONDITIONS}\n{_BSD_NO_ENDORSEMENT}",
        "BSD 3-Clause License",
    ),
    *_build_templates(
        "Apache-2.0", PERMISSIVE, _APACHE, "under the Apache License, Version 2.0"
    ),
    *_build_templates(
        "MPL-2.0", COPYLEFT, _MOZILLA, "under the Mozilla Public License, version 2.0"
    ),
    *_build_templates("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    *_build_templates("CC0-1.0", PUBLIC_DOMAIN, "under CC0 1.0", "CC0 1.0 Universal"),
    *(
        template
        for spdx_id, name, version in _GNU_LICENSES
        for template in _build_templates(
            spdx_id,
            COPYLEFT,
            _GNU.format(name=name, version=version),
            f"under the {name}, version {version}",
        )
    ),
    *(
        template
        for code, name, category in _CREATIVE_COMMONS
        for template in _build_templates(
            f"CC-{code}-4.0",
            category,
            f"under CC {code} 4.0",
            f"Creative Commons {name} 4.0",
        )
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", RESERVED, "All rights reserved"),
)
