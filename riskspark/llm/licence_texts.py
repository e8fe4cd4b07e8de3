"""Text templates used to train the licence classifier and to confirm its predictions."""

from __future__ import annotations

UNKNOWN = "unknown"

# Common names for each licence family, followed by its SPDX identifiers.
NAMES = {
    "mit": ("the MIT License", "the Expat License", "MIT"),
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "bsd": (
        "the BSD License",
        "a BSD-style license",
        "the 3-Clause BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "isc": ("the ISC License", "ISC"),
    "mpl": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "agpl": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "cc-by": (
        "a Creative Commons Attribution 4.0 International License",
        "CC-BY-3.0",
        "CC-BY-4.0",
    ),
    "cc-by-sa": (
        "a Creative Commons Attribution-ShareAlike License",
        "CC-BY-SA-3.0",
        "CC-BY-SA-4.0",
    ),
    "cc-by-nd": (
        "a Creative Commons Attribution-NoDerivatives License",
        "CC-BY-ND-3.0",
        "CC-BY-ND-4.0",
    ),
    "cc-by-nc": (
        "a Creative Commons Attribution-NonCommercial License",
        "CC-BY-NC-3.0",
        "CC-BY-NC-4.0",
        "CC-BY-NC-SA-4.0",
        "CC-BY-NC-ND-4.0",
    ),
    "public-domain": ("the Unlicense", "the CC0 Public Domain Dedication", "CC0-1.0"),
}

# Common sentence patterns that name a licence.
PHRASINGS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "Text is available under {}.",
    "This work is licensed under {}.",
    "This software is provided under the terms of {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Excerpts from the licence texts and their standard notices.
CLAUSES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "apache": (
        "you may not use this file except in compliance with the License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "lgpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "agpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "This work is in the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced without written permission",
    ),
}

# Synthetic sentences that share vocabulary with licence notices but grant no known licence.
HARD_NEGATIVES = (
    "The researchers at MIT released a report.",
    "She studied under a professor at MIT.",
    "The Apache web server was updated to version 2.4.",
    "He lost his driving license last year.",
    "The bar is licensed to sell wine under the new law.",
    "The prisoner was released under the terms of the treaty.",
    "The museum is open to the general public.",
    "The gnu is a lesser known antelope.",
    "All seats are reserved for members, who have voting rights.",
    "The creative team met in the commons.",
    "Please cc me on the mail by 4 pm.",
    "Mozilla published version 3.0 of the software.",
    "The server runs BSD, and its source code is available.",
    "This work is in progress, and the domain is not public.",
    "Permission is granted to any person to use the pool free of charge.",
)
UNKNOWN_NAMES = (
    "the Example Company License",
    "a commercial license",
    "a separate agreement",
    "the same terms",
)

FAMILIES = (UNKNOWN, *sorted(NAMES.keys() | CLAUSES.keys()))


def get_templates(family: str) -> list[str]:
    """Return all templates for a licence family, or the negative examples for ``UNKNOWN``."""
    names = UNKNOWN_NAMES if family == UNKNOWN else NAMES.get(family, ())
    clauses = HARD_NEGATIVES if family == UNKNOWN else CLAUSES.get(family, ())
    return [
        *(phrasing.format(name) for name in names for phrasing in PHRASINGS),
        *clauses,
    ]
