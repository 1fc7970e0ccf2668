"""Text templates for detecting common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice that grants the license ``label``.

    Related licenses can differ by only a word or two, so token overlap alone can't distinguish them. A text block
    must also contain an exact match for every phrase in ``needs`` and for none in ``unless``.
    """

    label: str
    text: str
    needs: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()


def _name_template(label: str, name: str, *excluded_suffixes: str) -> LicenseTemplate:
    """Build a template that matches the full license name unless it is followed by one of ``excluded_suffixes``."""
    return LicenseTemplate(
        label,
        name,
        needs=(name,),
        unless=tuple(f"{name} {suffix}" for suffix in excluded_suffixes),
    )


def _gnu_notice_template(label: str, name: str, version: str) -> LicenseTemplate:
    """Build a template for the standard GNU license notice, omitting the leading program name."""
    text = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
    )
    return LicenseTemplate(label, text, needs=(name, f"version {version} of"))


# Maps phrases, matched as consecutive words, to license labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Each license's common names, short notices and grant clauses from its standard text.
TEMPLATES = (
    _name_template("agpl-3", "GNU Affero General Public License, version 3"),
    _name_template("agpl-3", "SPDX-License-Identifier: AGPL-3.0"),
    _gnu_notice_template("agpl-3", "GNU Affero General Public License", "3"),
    _name_template("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2",
        "under the Apache License, Version 2.0",
        needs=("Apache License, Version 2",),
    ),
    _name_template("apache-2", "under the Apache License 2.0"),
    _name_template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        needs=("Apache", "2.0"),
    ),
    _name_template("bsd", "under the BSD license"),
    _name_template("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        unless=("not permitted",),
    ),
    _name_template("cc-by", "under CC BY", "NC", "ND", "SA"),
    *(
        _name_template("cc-by", f"Creative Commons Attribution {suffix}")
        for suffix in ("License", "3.0", "4.0")
    ),
    _name_template("cc-by-nc", "under CC BY-NC"),
    _name_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    _name_template("cc-by-nd", "under CC BY-ND"),
    _name_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    _name_template("cc-by-sa", "under CC BY-SA"),
    _name_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    _name_template("cc0", "CC0 1.0 Universal"),
    _name_template("gpl-2", "GNU General Public License, version 2"),
    _name_template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    _gnu_notice_template("gpl-2", "GNU General Public License", "2"),
    _name_template("gpl-3", "GNU General Public License, version 3"),
    _name_template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    _gnu_notice_template("gpl-3", "GNU General Public License", "3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        needs=("without fee",),
    ),
    _name_template("lgpl", "the GNU Lesser General Public License"),
    _name_template("lgpl", "SPDX-License-Identifier: LGPL"),
    _name_template("mit", "under the MIT License"),
    _name_template("mit", "under the terms of the MIT License"),
    _name_template("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        needs=("Permission is hereby granted",),
    ),
    _name_template("mpl-2", "Mozilla Public License 2.0"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        needs=("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        needs=("unencumbered", "public domain"),
    ),
)
