"""Templates for licence detection, based on the standard notices of public licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice and the key phrases that must match exactly (the full text by default)."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that identify a licence in any context. Every occurrence is counted and located.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)


def _gnu_notices(label: str, variant: str, version: str) -> tuple[LicenseTemplate, ...]:
    title = f"GNU {variant} Public License"
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{title} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )
    return (
        LicenseTemplate(label, header, (title, f"version {version}")),
        LicenseTemplate(label, f"{title}, version {version}"),
    )


def _creative_commons_notices(label: str, terms: str) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate(label, f"{name} {version}")
        for name in (label, f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    )


NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance with"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        ("source and binary forms", "are permitted provided that"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    *_gnu_notices("gpl-2", "General", "2"),
    *_gnu_notices("gpl-3", "General", "3"),
    *_gnu_notices("lgpl-2.1", "Lesser General", "2.1"),
    *_gnu_notices("lgpl-3", "Lesser General", "3"),
    *_gnu_notices("agpl-3", "Affero General", "3"),
    *_creative_commons_notices("cc-by", "Attribution"),
    *_creative_commons_notices("cc-by-sa", "Attribution-ShareAlike"),
    *_creative_commons_notices("cc-by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_notices("cc-by-nc", "Attribution-NonCommercial"),
    *_creative_commons_notices("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
)
