"""Default templates for licence detection: SPDX tags, notices, standard file headers and short licence texts."""

# A notice is a prefix followed by one of a licence's names. Licences are keyed by SPDX identifier.
NOTICE_PREFIXES = tuple(
    f"{subject}{verb} under"
    for subject in ("", "This work is ", "This project is ", "This software is ")
    for verb in ("licensed", "released", "distributed")
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = {
    f"{family}-{version:.1f}": (_GNU[family], version)
    for family, version in (
        ("GPL", 2),
        ("GPL", 3),
        ("LGPL", 2.1),
        ("LGPL", 3),
        ("AGPL", 3),
    )
}

LICENCE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **{
        licence: (f"the GNU {kind} Public License, version {version}",)
        for licence, (kind, version) in _GNU_VERSIONS.items()
    },
    **{
        f"CC-{terms}-4.0": (
            f"CC {terms} 4.0",
            f"a Creative Commons {'-'.join(map(_CREATIVE_COMMONS.get, terms.split('-')))} 4.0 International License",
        )
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS_AND_DISCLAIMER = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# (licence, template text) pairs. A licence can have several templates.
TEMPLATES = (
    ("MIT", f"{_MIT_GRANT}\n\n{_MIT_CONDITIONS_AND_DISCLAIMER}"),
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_ENDORSEMENT),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    *(
        (licence, _GPL_HEADER.format(*kind_and_version))
        for licence, kind_and_version in _GNU_VERSIONS.items()
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (licence, f"SPDX-License-Identifier: {licence}")
        for licence in (*LICENCE_NAMES, "Unlicense")
    ),
    *(
        (licence, f"{prefix} {name}.")
        for licence, names in LICENCE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
)
