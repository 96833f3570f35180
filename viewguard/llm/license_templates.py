"""The default licence templates: SPDX tags, notices, standard headers and short full texts."""

from __future__ import annotations

# Maps each SPDX identifier to its licence category, followed by the aliases used in notices.
_LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        "the GNU Affero General Public License, version 3",
        "the AGPLv3",
    ),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("permissive", "CC0 1.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("permissive", "the ISC License"),
    "LGPL-3.0": (
        "copyleft",
        "the GNU Lesser General Public License, version 3",
        "the LGPLv3",
    ),
    "MIT": ("permissive", "the MIT License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "Unlicense": ("permissive", "the Unlicense"),
    "LicenseRef-All-Rights-Reserved": ("restricted",),
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Excerpts from the published licence texts.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

# A text containing the third BSD clause also contains the second, so both licences are reported.
_BSD_SECOND_CLAUSE = """Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

LICENSE_CATEGORIES = {
    spdx_id: category for spdx_id, (category, *_) in _LICENSES.items()
}

TEMPLATES = (
    *(
        (spdx_id, f"{prefix} {alias}")
        for spdx_id, (_, *aliases) in _LICENSES.items()
        for alias in aliases
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSES),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD_SECOND_CLAUSE),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("GPL-2.0", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General", 3)),
    ("ISC", _ISC_GRANT),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT}\n\n{_MIT_CONDITIONS}"),
    ("MPL-2.0", _MPL_HEADER),
    ("Unlicense", _UNLICENSE_OPENING),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
