"""Default notice templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The ASCII text of a license notice, with required key phrases in square brackets.

    A ``base`` template is a standalone phrase whose match count and positions are also reported.
    """

    label: str
    wording: str
    base: bool = False


# Phrases that indicate a license wherever they appear in a text.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "[CC BY]", base=True),
    LicenseTemplate("gpl", "[General Public License]", base=True),
    LicenseTemplate("reserved", "[All rights reserved]", base=True),
)

# Short-form statements of common licenses and the opening text of their standard notices.
NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the GNU [Affero General Public License]"
    ),
    LicenseTemplate("apache", "Licensed under the [Apache License], Version 2.0"),
    LicenseTemplate("apache", "[SPDX-License-Identifier: Apache]-2.0"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "under the [BSD License]"),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate("cc-by", "licensed under a [Creative Commons Attribution] License"),
    LicenseTemplate("cc-by-nc", "under [CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "under [CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "under [CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gfdl", "under the terms of the [GNU Free Documentation License]"),
    LicenseTemplate("gpl-2", "under the [GNU General Public License], [version 2]"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the [Free Software"
        " Foundation]; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-3", "under the [GNU General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the [Free Software"
        " Foundation], either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or [distribute this software for any purpose]"
        " [with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenseTemplate("mit", "Released under the [MIT License]"),
    LicenseTemplate("mit", "Licensed under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of"
        " [this software and associated documentation files]",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("mpl", "subject to the terms of the [Mozilla Public License]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
