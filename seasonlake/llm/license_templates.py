"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license, and the fraction of its words a span must match in order.

    Matching ignores case and punctuation. Words in braces are required regardless of the score;
    they distinguish licenses whose notices are otherwise similar.
    """

    label: str
    text: str
    min_score: float = 1.0


_NOTICE_MIN_SCORE = 0.7

# The three phrases whose individual occurrences are counted in document summaries.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# License names as they appear in one-line statements.
LICENSE_NAMES = (
    LicenseTemplate("agpl-3", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "Apache License 2.0"),
    LicenseTemplate("apache-2", "Apache 2.0 License"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2.0"),
)


def _build_gnu_notice(name: str, version: int) -> str:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {{GNU {name}}} Public License as published by the Free Software Foundation, "
        f"either {{version {version}}} of the License, or (at your option) any later version."
    )


# The opening sentences of standard notices, which are often slightly reworded when copied.
NOTICES = tuple(
    LicenseTemplate(label, text, _NOTICE_MIN_SCORE)
    for label, text in {
        "agpl-3": _build_gnu_notice("Affero General", 3),
        "apache-2": (
            'Licensed under the {Apache} License, Version 2.0 (the "License"); you may not use '
            "this file except in compliance with the License. You may obtain a copy of the License "
            "at http://www.apache.org/licenses/LICENSE-2.0"
        ),
        "bsd": (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met: Redistributions of source "
            "code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer."
        ),
        "gpl-2": _build_gnu_notice("General", 2),
        "gpl-3": _build_gnu_notice("General", 3),
        "isc": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."
        ),
        "mit": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"
        ),
        "mpl-2": (
            "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. "
            "2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
            "https://mozilla.org/MPL/2.0/."
        ),
        "unlicense": (
            "This is free and unencumbered software released into the public domain. Anyone is "
            "free to copy, modify, publish, use, compile, sell, or distribute this software, "
            "either in source code form or as a compiled binary, for any purpose, commercial or "
            "non-commercial, and by any means."
        ),
    }.items()
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + NOTICES
