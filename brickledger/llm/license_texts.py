"""Default phrases and templates for the license scan."""

# License names, matched as exact word sequences and mapped to their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Common one-line notices and distinctive sentences from the license texts, keyed by label.
LICENSE_TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "cc-by": ["Licensed under CC BY", "Licensed under a Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": [
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": [
        "Licensed under the GNU General Public License",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation",
        "SPDX-License-Identifier: GPL",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
