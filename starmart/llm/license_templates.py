"""Text templates for the licence scan: licence names and their standard notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A ``base`` template must match verbatim, and every match is reported. Other templates allow fuzzy matches."""

    label: str
    text: str
    base: bool = False


# The names of three licence families.
BASE_PHRASES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

# Short names of the Creative Commons licences, mapped to their full names without the "Creative Commons" prefix.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation"
)
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
# Opening sentences of licences and their standard notices, as published by the licence stewards.
_NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "bsd": [
        "BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "isc": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "mpl": [
        "Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ],
    "epl": ["Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "all-rights-reserved": ["All rights reserved"],
}
_SPDX_FAMILIES = (
    "mit",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "bsd",
    "isc",
    "mpl",
    "epl",
    "unlicense",
    "cc0",
)

TEMPLATES = (
    *(Template(label, phrase, base=True) for label, phrase in BASE_PHRASES.items()),
    *(Template(label, text) for label, texts in _NOTICES.items() for text in texts),
    *(
        Template(label, text)
        for label, name in _GNU_NAMES.items()
        for text in (name, _GNU_NOTICE.format(name))
    ),
    *(Template(label, f"under {label}") for label in _CREATIVE_COMMONS),
    *(
        Template(label, f"{label} {version}")
        for label in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    *(
        Template(label, f"Creative Commons {name}")
        for label, name in _CREATIVE_COMMONS.items()
    ),
    *(Template(label, f"SPDX-License-Identifier: {label}") for label in _SPDX_FAMILIES),
)
