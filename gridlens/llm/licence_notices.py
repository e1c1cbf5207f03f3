"""Licence notice templates used to train the licence classifier and validate its predictions."""

from __future__ import annotations

# Common phrases that grant a licence by name.
GRANT_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "Available under {}",
)

# Names and SPDX identifiers for each licence family.
LICENCE_NAMES = {
    "agpl": ("the GNU Affero General Public License", "the AGPL", "the GNU AGPL v3"),
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
    ),
    "bsd": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the 2-clause BSD license",
        "a BSD-style license",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL v3",
        "the GPL",
    ),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
    ),
    "mit": ("the MIT License", "an MIT-style license", "the MIT X11 license"),
    "mpl": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "the MPL 2.0",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the Unlicense",
        "the Creative Commons Zero license",
    ),
}
SPDX_IDENTIFIERS = {
    "agpl": ("AGPL-3.0",),
    "apache": ("Apache-2.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-nc": ("CC-BY-NC-4.0",),
    "cc-by-nd": ("CC-BY-ND-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT",),
    "mpl": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# The opening words of the standard notices.
_GNU_NOTICE_TEMPLATE = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation"
)
NOTICES = {
    "agpl": (_GNU_NOTICE_TEMPLATE.format("Affero General"),),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "gpl": (_GNU_NOTICE_TEMPLATE.format("General"),),
    "lgpl": (_GNU_NOTICE_TEMPLATE.format("Lesser General"),),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
}

TEMPLATES = {
    family: (
        *(
            grant.format(name)
            for name in LICENCE_NAMES.get(family, ())
            for grant in GRANT_TEMPLATES
        ),
        *(
            f"SPDX-License-Identifier: {identifier}"
            for identifier in SPDX_IDENTIFIERS.get(family, ())
        ),
        *NOTICES.get(family, ()),
    )
    for family in sorted({*LICENCE_NAMES, *NOTICES})
}

# Hard negatives: other licences and ordinary prose that resemble a template but belong to no supported family.
_OTHER_LICENCE_NAMES = (
    "the Eclipse Public License, version 2.0",
    "the Artistic License",
    "the Boost Software License, Version 1.0",
    "the Open Government Licence v3.0",
    "a commercial license",
    "the same terms as the original work",
)
HARD_NEGATIVES = (
    *(grant.format(name) for name in _OTHER_LICENCE_NAMES for grant in GRANT_TEMPLATES),
    "SPDX-License-Identifier: EPL-2.0",
    "The suspect was released under the terms of the agreement",
    "A license is needed to sell to the general public",
    "All seats are reserved and all rights of way are marked",
    "They studied at MIT and work on free software for the Apache web server",
    "The source of this file is not available in any version",
    "Creative people meet on the commons",
)
