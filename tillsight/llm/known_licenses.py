"""Notices of common licenses by SPDX identifier: what documents say about their license, file
headers, and the full texts in the folder ``license_texts``.

The texts of AGPL-3.0 and of the CC-BY variants other than CC-BY-4.0 were put together from GPL-3.0 and
CC-BY-4.0 with their own sections. They serve to recognise these licenses, not to quote them."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

TEXTS = Path(__file__).with_name("license_texts")

# Names as they follow "under the".
NAMES = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("3-Clause BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "BSD": ("BSD License",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 License"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL", "Do What The Fuck You Want To Public License"),
    "Zlib": ("zlib License", "zlib/libpng License"),
}
GNU = (
    ("GPL", "General", ("1.0", "2.0", "3.0")),
    ("LGPL", "Lesser General", ("2.1", "3.0")),
    ("LGPL", "Library General", ("2.0",)),
    ("AGPL", "Affero General", ("3.0",)),
)
CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
HEADERS = (
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License",
    ),
    (
        "BSD",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    ),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
)


def known_notices() -> Iterator[tuple[str, str]]:
    """``license, text`` of every notice."""
    for license, names in NAMES.items():
        for name in names:
            yield from _stated(license, f"the {name}")
            yield license, f"or the {name}"
        for said in ("licensed", "released", "distributed"):
            yield license, f"{said} under {license}"
    for short, kind, versions in GNU:
        yield from _gnu(short, f"GNU {kind} Public License", versions)
    for short, name in CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license = f"CC-{short}-{version}"
            yield license, f"under CC {short} {version}"
            for said in (f"Creative Commons {name} {version}", f"Creative Commons {name} License {version}"):
                yield from _stated(license, said)
                yield from _stated(license, f"a {said}")
                yield from _stated(license, f"the {said}")
    yield from HEADERS
    for file in sorted(TEXTS.glob("*.txt")):
        yield file.stem, file.read_text(encoding="utf-8")


def _stated(license: str, name: str) -> Iterator[tuple[str, str]]:
    yield license, f"under {name}"
    yield license, f"under the terms of {name}"


def _gnu(short: str, name: str, versions: tuple[str, ...]) -> Iterator[tuple[str, str]]:
    for version in versions:
        number = version.removesuffix(".0")
        only, later = f"{short}-{version}-only", f"{short}-{version}-or-later"
        for said in (f"{name}, version {number}", f"{name} v{number}", f"{name} v{version}", f"{short}v{number}", f"{short} {version}"):
            yield from _stated(only, f"the {said}")
            yield from _stated(later, f"the {said} or later")
            yield only, f"or the {said}"
        for said in (f"{short}v{number}", f"{short} {version}"):
            yield only, f"under {said}"
            yield later, f"under {said} or later"
        yield later, f"under the {name}, version {number} or any later version"
        program = "library" if short == "LGPL" else "program"
        start = (
            f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation"
        )
        warranty = (
            f"This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details"
        )
        for license, which in (
            (only, f"version {number} of the License"),
            (later, f"either version {number} of the License, or (at your option) any later version"),
        ):
            yield license, f"{start}, {which}"
            yield license, f"{start}, {which}. {warranty}"
