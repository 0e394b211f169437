"""Templates for common licences and licence notices, in SPDX License List markup."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies a licence. Several templates may share a label."""

    name: str
    label: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*choices: str) -> str:
    pattern = "|".join(choices)
    return f'<<var;name="choice";original="{choices[0]}";match="{pattern}">>'


def _wildcard(name: str) -> str:
    return f'<<var;name="{name}";original="";match=".+">>'


def _creative_commons(code: str, terms: str) -> Template:
    title = _one_of(f"CC {code}", f"Creative Commons {terms}")
    return Template(
        f"cc-{code.lower()} notice",
        f"cc-{code.lower()}",
        f"{title} {_one_of('4.0', '3.0', '2.5', '2.0')}",
    )


# Templates that match only the name of a licence family.
NAME_TEMPLATES = (
    Template("mit name", "mit", "MIT License"),
    Template("apache name", "apache", "Apache License"),
    Template("gpl name", "gpl", "General Public License"),
)

_BSD_CLAUSES = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional("1.")} Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. {_optional("2.")} Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_FSF_CLAUSE = (
    f"{_optional('as published by the Free Software Foundation')} {_optional('either')}"
)

# Templates that match operative licence text and standard licence notices.
TEXT_TEMPLATES = (
    Template(
        "mit grant",
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of {_wildcard("work")} (the
        {_one_of("Software", "Materials")}), to deal in the {_one_of("Software", "Materials")} without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies""",
    ),
    Template(
        "mit notice",
        "mit",
        f"{_one_of('released', 'licensed', 'distributed')} under {_optional('the terms of')} the MIT License",
    ),
    Template(
        "isc grant",
        "isc",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    ),
    Template(
        "bsd-2-clause text", "bsd-2-clause", f"{_BSD_CLAUSES} This software is provided"
    ),
    Template(
        "bsd-3-clause text",
        "bsd-3-clause",
        f"""{_BSD_CLAUSES} {_optional("3.")} Neither the name of {_wildcard("holder")} nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    ),
    Template(
        "apache-2.0 notice",
        "apache-2.0",
        f"under {_optional('the terms of')} the Apache License, {_optional('Version')} 2.0",
    ),
    *(
        Template(
            f"{label} notice",
            label,
            f"GNU {family} Public License {_FSF_CLAUSE} version {version}",
        )
        for label, family, version in (
            ("gpl-2.0", "General", "2"),
            ("gpl-3.0", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3.0", "Lesser General", "3"),
            ("agpl-3.0", "Affero General", "3"),
        )
    ),
    Template(
        "mpl-2.0 notice",
        "mpl-2.0",
        f"Mozilla Public License, {_optional(_one_of('v.', 'version'))} 2.0",
    ),
    Template(
        "unlicense text",
        "unlicense",
        "free and unencumbered software released into the public domain",
    ),
    Template(
        "cc0 notice",
        "cc0",
        f"{_one_of('CC0', 'Creative Commons Zero')} {_one_of('1.0', 'v1.0')}",
    ),
    _creative_commons("BY", "Attribution"),
    _creative_commons("BY-SA", "Attribution-ShareAlike"),
    _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    _creative_commons("BY-NC", "Attribution-NonCommercial"),
    _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("reservation", "all-rights-reserved", "All rights reserved"),
)

TEMPLATES = NAME_TEMPLATES + TEXT_TEMPLATES
