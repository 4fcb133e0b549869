"""Text templates for detecting common licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice template. Phrases in braces are required; other words add to the score.

    ``base`` marks the short licence mentions whose occurrences are counted in the licence report.
    """

    label: str
    text: str
    base: bool = False


_GPL_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {GNU General Public License} "
    "as published by the Free Software Foundation, either "
)

# Short references to licences, and the opening words of their standard notices.
TEMPLATES = (
    LicenseTemplate("mit", "{under the MIT License}", base=True),
    LicenseTemplate("apache-2", "{Apache License, Version 2}", base=True),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}", base=True),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), {to deal in the Software "
        "without restriction}",
    ),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("apache-2", "www.{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "gpl-2", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the {GNU General Public License}, {version 3}"
    ),
    LicenseTemplate("gpl-2", _GPL_NOTICE + "{version 2}"),
    LicenseTemplate("gpl-3", _GPL_NOTICE + "{version 3}"),
    LicenseTemplate("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate(
        "unlicense", "{free and unencumbered software} released into the public domain"
    ),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)
