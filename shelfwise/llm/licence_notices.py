"""Notices of common licences: their sentences, and the licence that each sequence states.

``{name}`` in a sentence stands for a name of any words.
"""

from __future__ import annotations

#: Names by which short notices such as "Licensed under the ... ." call a licence.
NAMES = {
    "Apache-2.0": ["the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "MPL 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPLv3"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPLv2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons Zero v1.0 Universal License"],
    "Unlicense": ["the Unlicense"],
}
BEGINNINGS = ["Licensed under", "Released under", "This work is licensed under", "This project is licensed under",
              "This software is licensed under", "This program is licensed under"]

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Earlier versions, with what stands between version and "License".
OLDER_VERSIONS = {"3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}

#: The titles of whole licence texts.
TITLES = {
    "Apache License Version 2.0, January 2004": "Apache-2.0",
    "GNU GENERAL PUBLIC LICENSE Version 2, June 1991": "GPL-2.0-only",
    "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "GPL-3.0-only",
    "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999": "LGPL-2.1-only",
    "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "LGPL-3.0-only",
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007": "AGPL-3.0-only",
    "Mozilla Public License Version 2.0": "MPL-2.0",
}

#: The GNU licences' own notices: identifier, name and version.
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]

SENTENCES = {
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc0": "To the extent possible under law, {name} has waived all copyright and related or neighboring rights to {name}.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
RULES = {
    ("isc",): "ISC",
    ("isc-and",): "ISC",
    ("mpl2",): "MPL-2.0",
    ("bsd-use", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-use", "bsd-source", "bsd-binary", "bsd-name"): "BSD-3-Clause",
    ("cc0",): "CC0-1.0",
    ("unlicense",): "Unlicense",
}
#: A BSD notice may open with "All rights reserved.", which then is no statement of its own.
RULES |= {("reserved", *names): licence for names, licence in RULES.items() if names[0] == "bsd-use"}


def _add(sentence: str, licence: str) -> None:
    SENTENCES[sentence] = sentence
    RULES[sentence,] = licence


for _licence, _names in NAMES.items():
    for _name in _names:
        for _beginning in BEGINNINGS:
            _add(f"{_beginning} {_name}.", _licence)
for _code, _name in CREATIVE_COMMONS.items():
    for _beginning in BEGINNINGS:
        for _called in (f"CC {_code} 4.0", f"a Creative Commons {_name} 4.0 International License", f"the Creative Commons {_name} 4.0 International License"):
            _add(f"{_beginning} {_called}.", f"CC-{_code}-4.0")
        for _version, _region in OLDER_VERSIONS.items():
            for _called in (f"CC {_code} {_version}", *[f"{_article} Creative Commons {_name} {_version} {_kind}License" for _article in ("a", "the")
                                                        for _kind in ("", f"{_region} ", "International ")]):
                _add(f"{_beginning} {_called}.", f"CC-{_code}-{_version}")
for _title, _licence in TITLES.items():
    _add(_title, _licence)
for _thing in ("program", "library", "software"):
    _hope = f"This {_thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    SENTENCES[_hope] = _hope
    for _code, _name, _version in GNU:
        _free = f"This {_thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation"
        for _end, _which in ((f"either version {_version} of the License, or (at your option) any later version", "or-later"),
                             (f"version {_version} of the License", "only"), (f"version {_version}", "only")):
            _add(f"{_free}, {_end}.", f"{_code}-{_which}")
            RULES[f"{_free}, {_end}.", _hope] = f"{_code}-{_which}"
