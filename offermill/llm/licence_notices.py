"""License notice templates by license family, and negative examples that resemble notices."""

import re
from collections import defaultdict

UNKNOWN = "unknown"

# Family for notices that only reserve rights. Many licenses open with one before granting rights.
PROPRIETARY = "proprietary"

# Commonly cited names for each license family.
LICENCE_NAMES = {
    "apache": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
    ],
    "mit": ["the MIT License", "the MIT (Expat) License"],
    "bsd": [
        "the BSD License",
        "the BSD 3-Clause License",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ],
    "gpl": [
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "agpl": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "mpl": [
        "the Mozilla Public License",
        "the Mozilla Public License, version 2.0",
        "MPL-2.0",
    ],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ],
    "cc-by-nc": [
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ],
    "public-domain": ["CC0 1.0", "CC0 1.0 Universal", "the Unlicense"],
}

# Templates for license declarations; the placeholder takes a license name.
DECLARATION_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "Published under the terms of {}.",
    "SPDX-License-Identifier: {}",
]

# Words inserted into a declaration to negate it.
NEGATIONS = ["not", "no longer", "never"]

# Short names used in the "License:" field of package metadata.
SHORT_NAMES = {
    "apache": ["Apache-2.0"],
    "mit": ["MIT"],
    "bsd": ["BSD", "BSD-2-Clause", "BSD-3-Clause"],
    "gpl": ["GPL", "GPLv2", "GPLv3"],
    "lgpl": ["LGPL", "LGPLv3"],
    "agpl": ["AGPL", "AGPLv3"],
    "mpl": ["MPL"],
    "public-domain": ["CC0", "Unlicense"],
}

# Titles of the full license texts.
TITLES = {
    "apache": ["Apache License Version 2.0, January 2004"],
    "gpl": [
        "GNU General Public License Version 2, June 1991",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "lgpl": [
        "GNU Library General Public License Version 2, June 1991",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "agpl": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "mpl": ["Mozilla Public License Version 1.1", "Mozilla Public License Version 2.0"],
    "cc-by": ["Attribution 4.0 International"],
    "cc-by-sa": ["Attribution-ShareAlike 4.0 International"],
    "cc-by-nd": ["Attribution-NoDerivatives 4.0 International"],
    "cc-by-nc": ["Attribution-NonCommercial 4.0 International"],
    "public-domain": ["CC0 1.0 Universal"],
}

# Boilerplate common to all families. These sentences contain "not" but do not negate the notice.
BOILERPLATE_SENTENCES = [
    "You may not use this file except in compliance with the License.",
    "If a copy was not distributed with this file, you can obtain one from the authors.",
    "You should have received a copy along with this program; if not, write to us.",
    "There is no warranty, including but not limited to fitness for a purpose.",
]

# Excerpts from standard license headers and full texts.
STANDARD_WORDING = {
    "apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "mit": [
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Hard negatives: licenses outside the families above, and unrelated text with similar vocabulary.
OTHER_LICENCE_NAMES = [
    "the Eclipse Public License 2.0",
    "the Artistic License, Version 2.0",
    "the Boost Software License 1.0",
    "the GNU Free Documentation License, version 1.3",
    "the Open Government Licence 3.0",
    "a commercial license",
    "the laws of the state",
]
HARD_NEGATIVE_SENTENCES = [
    "The driving license was renewed under the new rules.",
    "The suspect was released under supervision.",
    "The study was carried out at MIT and published in 2004.",
    "The Apache web server, version 2.0, is still in use.",
    "The general public is free to visit the GNU exhibition.",
    "Mozilla released version 4.0 of its browser.",
    "BSD systems are distributed with source and binary packages.",
    "All seats are reserved, and all members have the same rights.",
    "The commons were a creative answer to the use of public land.",
    "Send a CC to the office by 4 o'clock.",
]


def build_notice_templates() -> dict[str, list[str]]:
    """Return the notice templates for each license family."""
    notices = defaultdict(list)
    declarations = {
        family: _format_declarations(names) for family, names in LICENCE_NAMES.items()
    }
    metadata_lines = {
        family: [f"License: {n}" for n in names]
        for family, names in SHORT_NAMES.items()
    }
    for templates_by_family in (declarations, metadata_lines, TITLES, STANDARD_WORDING):
        for family, templates in templates_by_family.items():
            notices[family] += templates
    return dict(sorted(notices.items()))


def build_negative_examples() -> list[str]:
    """Return sentences that resemble notices but must be classified as ``UNKNOWN``."""
    declarations = _format_declarations(
        [name for names in LICENCE_NAMES.values() for name in names]
    )
    negated = [
        re.sub(r"\w+ under", rf"{negation} \g<0>", sentence)
        for sentence in declarations
        for negation in NEGATIONS
        if " under " in sentence
    ]
    return (
        _format_declarations(OTHER_LICENCE_NAMES)
        + negated
        + HARD_NEGATIVE_SENTENCES
        + BOILERPLATE_SENTENCES
    )


def _format_declarations(names: list[str]) -> list[str]:
    return [
        template.format(name) for name in names for template in DECLARATION_TEMPLATES
    ]
