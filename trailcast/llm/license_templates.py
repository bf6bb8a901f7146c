"""License name and notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template text and its license label. Names must match word for word; notices allow fuzzy matches."""

    label: str
    text: str
    is_name: bool = False


_GNU_NOTICE = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""
# Creative Commons license titles, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Three license names, followed by the standard notices published by each license's authors.
TEMPLATES = (
    LicenseTemplate("mit", "MIT License", is_name=True),
    LicenseTemplate("apache", "Apache License", is_name=True),
    LicenseTemplate("gpl", "General Public License", is_name=True),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate("gpl", _GNU_NOTICE.format("program", "General")),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("library", "Lesser General")),
    LicenseTemplate("agpl", _GNU_NOTICE.format("program", "Affero General")),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(f"cc-{abbr.lower()}", f"CC {abbr} 4.0")
        for abbr in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(
            f"cc-{abbr.lower()}",
            f"licensed under a Creative Commons {title} 4.0 International License",
        )
        for abbr, title in _CREATIVE_COMMONS.items()
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
)
