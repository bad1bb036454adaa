"""Text templates for common licenses, keyed by SPDX identifier.

Each license has templates for its common one-line notices, its full header and its full text, with
and without any appendix. The grant paragraph is also a separate template, because source file
headers are matched paragraph by paragraph.

``license_texts`` does not include AGPL-3.0 or the CC-BY licenses, whose texts are matched by title.
"""

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNRECOGNIZED = "NOASSERTION"
# A BSD notice that does not specify the variant.
GENERIC_BSD = "LicenseRef-BSD"
# Software licenses that require at most an attribution notice.
PERMISSIVE = (
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "CC0-1.0",
    "ISC",
    GENERIC_BSD,
    "MIT",
    "Python-2.0",
    "Unlicense",
)
# Names used in headers for license families with obligations beyond an attribution notice.
RESTRICTIVE_NAMES = (
    "AGPL",
    "Artistic License",
    "Business Source License",
    "CC BY",
    "CDDL",
    "CeCILL",
    "Common Development and Distribution License",
    "Common Public License",
    "Creative Commons Attribution",
    "Eclipse Public License",
    "Elastic License",
    "EPL",
    "EUPL",
    "European Union Public Licence",
    "Free Documentation License",
    "General Public License",
    "GFDL",
    "GPL",
    "LGPL",
    "Mozilla Public License",
    "MPL",
    "Open Software License",
    "Server Side Public License",
    "SSPL",
)


def _read_license_text(spdx_id: str) -> str:
    return (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )


def _with_and_without_appendix(spdx_id: str) -> list[str]:
    terms, end_marker, appendix = _read_license_text(spdx_id).partition(
        "END OF TERMS AND CONDITIONS"
    )
    return [terms + end_marker + appendix, terms + end_marker]


def _bsd_templates(spdx_id: str) -> list[str]:
    """Return the full license text and its conditions section, which is often one paragraph."""
    text = _read_license_text(spdx_id)
    return [text, text.partition("THIS SOFTWARE IS PROVIDED")[0]]


def _one_line_notices(*names: str) -> list[str]:
    prefixes = [
        "Licensed under",
        "Released under the",
        "This work is licensed under the",
    ]
    return [f"{prefix} {name}." for name in names for prefix in prefixes]


def _gnu_templates(name: str, version: str) -> list[str]:
    grant = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation, either version {version} of "
        "the License, or (at your option) any later version."
    )
    header = (
        f"{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        f"PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of "
        f"the {name} along with this program"
    )
    suffixes = [
        ". If not, see <https://www.gnu.org/licenses/>.",
        "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, "
        "Boston, MA 02110-1301 USA.",
    ]
    single_version_grant = (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        f"of the {name} version {version} as published by the Free Software Foundation."
    )
    headers = [grant, single_version_grant, *(header + suffix for suffix in suffixes)]
    return [*_one_line_notices(f"{name}, version {version}"), *headers]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    title = f"Creative Commons {name} 4.0 International"
    return [
        *_one_line_notices(f"CC {code} 4.0", f"{title} License"),
        f"{title} Public License",
    ]


_APACHE_GRANT = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at"
)
_ASF_GRANT = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
    "agreements. See the NOTICE file distributed with this work for additional information "
    "regarding copyright ownership. The ASF licenses this file to you under the Apache License, "
    'Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at"
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)

_NOTICE_VARIANTS = {
    "AGPL-3.0": [
        *_gnu_templates("GNU Affero General Public License", "3"),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        *_one_line_notices("Apache License, Version 2.0"),
        _APACHE_GRANT,
        _ASF_GRANT,
        f"{_APACHE_GRANT} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the "
        "License.",
        *_with_and_without_appendix("Apache-2.0"),
    ],
    "BSD-2-Clause": [
        *_one_line_notices("BSD 2-Clause License"),
        *_bsd_templates("BSD-2-Clause"),
    ],
    "BSD-3-Clause": [
        *_one_line_notices("BSD 3-Clause License"),
        *_bsd_templates("BSD-3-Clause"),
    ],
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [*_one_line_notices("CC0 1.0 Universal"), _read_license_text("CC0-1.0")],
    "GPL-2.0": [
        *_gnu_templates("GNU General Public License", "2"),
        *_with_and_without_appendix("GPL-2.0"),
    ],
    "GPL-3.0": [
        *_gnu_templates("GNU General Public License", "3"),
        *_with_and_without_appendix("GPL-3.0"),
    ],
    "ISC": [
        *_one_line_notices("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        _read_license_text("ISC"),
    ],
    "LGPL-2.1": [
        *_gnu_templates("GNU Lesser General Public License", "2.1"),
        *_with_and_without_appendix("LGPL-2.1"),
    ],
    "LGPL-3.0": [
        *_gnu_templates("GNU Lesser General Public License", "3"),
        _read_license_text("LGPL-3.0"),
    ],
    GENERIC_BSD: [*_one_line_notices("BSD License"), _BSD_CONDITIONS],
    "MIT": [
        *_one_line_notices("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        _read_license_text("MIT"),
    ],
    "MPL-2.0": [
        *_one_line_notices("Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
        _read_license_text("MPL-2.0"),
    ],
    # This text ends with the ISC disclaimer and would otherwise be misclassified as ISC.
    "Python-2.0": [_read_license_text("Python-2.0")],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        _read_license_text("Unlicense"),
    ],
}

NOTICES = {
    **{
        spdx_id: [*texts, f"SPDX-License-Identifier: {spdx_id}"]
        for spdx_id, texts in _NOTICE_VARIANTS.items()
    },
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
}
