"""Built-in templates for the license scan: the standard text of common public licenses and their notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies the license ``label``. A match must reach ``min_score`` and contain the ``required`` phrase."""

    name: str
    label: str
    text: str
    required: str = ""
    min_score: float = 0.8


def _phrase_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(text, label, text, min_score=1.0)


# The most common phrases used to name a license.
BASE_PHRASES = (
    _phrase_template("mit", "under the mit license"),
    _phrase_template("apache-2", "apache license version 2"),
    _phrase_template("cc-by-nc", "cc by nc"),
)

# Maps each license label to the SPDX identifier used in source files.
SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "cc0": "CC0-1.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}
# Maps each GNU license label to its title and version.
GNU_LICENSES = {
    "agpl-3": ("GNU Affero General Public License", "3"),
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
}
# Maps each Creative Commons license label to the full names of its conditions.
CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""
UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""


def _gnu_templates(label: str, title: str, version: str) -> list[LicenseTemplate]:
    license_name = f"{title}, version {version}"
    return [
        LicenseTemplate(
            f"{label} header",
            label,
            GNU_HEADER.format(title=title, version=version),
            f"version {version} of",
        ),
        LicenseTemplate(
            f"{label} notice",
            label,
            f"licensed under the {license_name}",
            license_name,
            min_score=0.6,
        ),
    ]


def _creative_commons_templates(label: str, conditions: str) -> list[LicenseTemplate]:
    license_name = f"Creative Commons {conditions} 4.0"
    return [
        LicenseTemplate(
            f"{label} notice",
            label,
            f"licensed under a {license_name} International License",
            license_name,
            min_score=0.6,
        ),
        _phrase_template(label, f"{label} 4.0"),
    ]


STANDARD_TEMPLATES = (
    *BASE_PHRASES,
    _phrase_template("all-rights-reserved", "all rights reserved"),
    _phrase_template("cc0", "cc0 1.0 universal"),
    *(
        _phrase_template(label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in SPDX_IDENTIFIERS.items()
    ),
    LicenseTemplate(
        "apache-2 header", "apache-2", APACHE_HEADER, "apache license version 2"
    ),
    LicenseTemplate("bsd-2-clause grant", "bsd-2-clause", BSD_GRANT),
    LicenseTemplate(
        "bsd-3-clause grant",
        "bsd-3-clause",
        BSD_GRANT + BSD_THIRD_CLAUSE,
        "endorse or promote",
    ),
    LicenseTemplate("isc grant", "isc", ISC_GRANT, "with or without fee"),
    LicenseTemplate("mit grant", "mit", MIT_GRANT),
    LicenseTemplate(
        "mit notice",
        "mit",
        "distributed under the terms of the MIT License",
        "the mit license",
    ),
    LicenseTemplate("mpl-2 header", "mpl-2", MPL_HEADER, "mozilla public license"),
    LicenseTemplate("unlicense grant", "unlicense", UNLICENSE_GRANT),
    *(
        template
        for label, title_and_version in GNU_LICENSES.items()
        for template in _gnu_templates(label, *title_and_version)
    ),
    *(
        template
        for entry in CREATIVE_COMMONS_LICENSES.items()
        for template in _creative_commons_templates(*entry)
    ),
)
