"""Text templates for licence detection, covering standard notices and short-form references."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text to match. Square brackets mark required key phrases; there must be at least one."""

    label: str
    text: str


def _gnu_templates(label: str, name: str, version: str) -> tuple[Template, ...]:
    return (
        Template(label, f"licensed under the [{name}, version {version}]"),
        Template(label, f"[{name} v{version}]"),
        *(
            Template(label, f"[{label.partition('-')[0]}{prefix}{version}]")
            for prefix in ("v", " v", " version ")
        ),
        Template(
            label,
            f"free software: you can redistribute it and/or modify it under the terms of the [{name}] as published by "
            f"the Free Software Foundation, either [version {version}] of the License",
        ),
    )


def _creative_commons_templates(label: str, name: str) -> tuple[Template, ...]:
    license_code = label.removeprefix("cc-")
    aliases = (
        f"CC {license_code}",
        f"Creative Commons {name}",
        f"creativecommons.org/licenses/{license_code}",
    )
    versions = "1.0", "2.0", "2.5", "3.0", "4.0"
    return tuple(
        Template(label, f"[{alias} {version}]")
        for alias in aliases
        for version in versions
    )


def _spdx_templates(label: str, spdx_id: str) -> tuple[Template, ...]:
    compound = (
        Template(label, f"[SPDX-License-Identifier]: [{operator} {spdx_id}]")
        for operator in ("OR", "AND")
    )
    return Template(label, f"[SPDX-License-Identifier: {spdx_id}]"), *compound


# Maps each label to its SPDX licence identifier.
_SPDX_IDENTIFIERS = {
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

TEMPLATES = (
    *_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    *_creative_commons_templates("cc-by", "Attribution"),
    *_creative_commons_templates("cc-by-sa", "Attribution-ShareAlike"),
    *_creative_commons_templates("cc-by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_templates("cc-by-nc", "Attribution-NonCommercial"),
    *_creative_commons_templates("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    *(
        template
        for label, spdx_id in _SPDX_IDENTIFIERS.items()
        for template in _spdx_templates(label, spdx_id)
    ),
    Template("mit", "[MIT License]"),
    Template("mit", "[MIT Licence]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to [deal in the Software without restriction]',
    ),
    Template("apache-2", "Licensed under the [Apache License, Version 2].0"),
    Template("apache-2", "[Apache License 2.0]"),
    Template("apache-2", "www.[apache.org/licenses/LICENSE-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products derived from this software] "
        "without specific [prior written permission]",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted], provided that the above copyright notice",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template("mpl-2", "[Mozilla Public License Version 2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike] License"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial License]"),
    Template("cc-by-nc", "[under CC BY-NC]"),
    Template("cc-by-nc-sa", "[CC BY-NC-SA]"),
    Template("cc-by-nc-nd", "[CC BY-NC-ND]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)
