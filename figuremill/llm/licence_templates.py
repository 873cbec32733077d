"""Templates for the licence scanner: licence names, standard notices and SPDX tags."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern (``wording``) that identifies the licence ``label``. Phrases in square brackets are required."""

    label: str
    kind: str
    wording: str


NAME_TEMPLATES = (
    Template("gpl", "name", "[GNU General Public License]"),
    Template("apache", "name", "[Apache License]"),
    Template("cc-by", "name", "[CC BY]"),
    Template("mit", "name", "[MIT License]"),
)

_GNU_NOTICE = (
    "is free software: you can [redistribute it] and/or modify it under the terms of the [GNU {name} Public License] "
    "as published by the Free Software Foundation, either [version {version}] of the License, or (at your option) "
    "any later version."
)
_BSD_CONDITIONS = (
    "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that "
    "the following conditions are met: [Redistributions of source code] must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. [Redistributions in binary form] must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_NOTICE_TEXTS = {
    "agpl-3.0": [_GNU_NOTICE.format(name="Affero General", version=3)],
    "all-rights-reserved": ["[All rights reserved]"],
    "apache-2.0": [
        "Licensed under the [Apache License], [Version 2.0]",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ],
    "bsd-2-clause": [_BSD_CONDITIONS],
    "bsd-3-clause": [
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "[endorse or promote] products derived from this software without specific prior written permission."
    ],
    "bsl-1.0": ["Distributed under the [Boost Software License], Version 1.0"],
    "cc-by-4.0": ["[CC BY 4.0]", "[Creative Commons Attribution 4.0] International"],
    "cc-by-nc": ["[CC BY-NC]", "[Creative Commons Attribution-NonCommercial]"],
    "cc-by-nc-nd": [
        "[CC BY-NC-ND]",
        "[Creative Commons Attribution-NonCommercial-NoDerivatives]",
    ],
    "cc-by-nc-sa": [
        "[CC BY-NC-SA]",
        "[Creative Commons Attribution-NonCommercial-ShareAlike]",
    ],
    "cc-by-nd": ["[CC BY-ND]", "[Creative Commons Attribution-NoDerivatives]"],
    "cc-by-sa": ["[CC BY-SA]", "[Creative Commons Attribution-ShareAlike]"],
    "cc0-1.0": ["[CC0 1.0] Universal"],
    "epl-2.0": ["made available under the terms of the [Eclipse Public License] [2.0]"],
    "gpl-2.0": [
        _GNU_NOTICE.format(name="General", version=2),
        "licensed under the [GNU General Public License], [version 2]",
    ],
    "gpl-3.0": [
        _GNU_NOTICE.format(name="General", version=3),
        "licensed under the [GNU General Public License], [version 3]",
    ],
    "isc": [
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "lgpl-2.1": [_GNU_NOTICE.format(name="Lesser General", version="2.1")],
    "lgpl-3.0": [_GNU_NOTICE.format(name="Lesser General", version=3)],
    "mit": [
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software"
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]."
    ],
    "unlicense": [
        "This is [free and unencumbered software] released into the [public domain]."
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to [alter it and redistribute it freely], subject to the following restrictions"
    ],
}

NOTICE_TEMPLATES = tuple(
    Template(label, "notice", text)
    for label, texts in _NOTICE_TEXTS.items()
    for text in texts
)
TAG_TEMPLATES = tuple(
    Template(label, "tag", f"[SPDX-License-Identifier: {label}]")
    for label in _NOTICE_TEXTS
)
TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES + TAG_TEMPLATES
