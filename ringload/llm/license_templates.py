"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. An ``exact`` template matches only if all its words appear consecutively."""

    label: str
    text: str
    exact: bool = False


# Short phrases that name a license.
PHRASES = (
    LicenseTemplate("mit", "under the MIT license", exact=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
)

# Excerpts from the published texts and standard notices of common licenses.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("gpl", "under the GNU General Public License"),
    LicenseTemplate(
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "GNU Library General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0 International License"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate(
        "cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"
    ),
    LicenseTemplate(
        "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate(
        "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivs"
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
