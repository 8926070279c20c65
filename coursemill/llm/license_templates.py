"""Text templates for common licenses and license notices, as (label, template) pairs.

In a template, `[...]` is optional, `{a|b c}` lists alternatives, and `<name:2-8>` matches any two
to eight words. All other words are required. Matching ignores case and punctuation.
"""

# Name-only templates for four licenses.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU %s Public
    License as published by the Free Software Foundation, [either] version %s [of the License]
    [or (at your option) any later version]
"""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: <bullet:0-1> Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    <bullet:0-1> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. %s This software is provided [by <holder:1-12>] "as is"
"""

_BSD_ENDORSEMENT_CLAUSE = """
    <bullet:0-1> {Neither the name of <holder:1-12> nor the names of {its|their} contributors may
    |The name of <holder:1-12> may not} be used to endorse or promote products derived from this
    software without specific prior written permission.
"""

# Conditions that a Creative Commons license can add to attribution, keyed by abbreviation.
_CC_CONDITIONS = {
    "nc": "{NonCommercial|Non Commercial}",
    "nd": "{NoDerivatives|NoDerivs|No Derivatives}",
    "sa": "{ShareAlike|Share Alike}",
}


def _build_cc_templates(*conditions: str) -> list[tuple[str, str]]:
    label = "-".join(("cc", "by", *conditions))
    long_form = " ".join(_CC_CONDITIONS[condition] for condition in conditions)
    version = "{1.0|2.0|2.5|3.0|4.0} [{International|Unported|Generic}]"
    return [
        (label, f"{label} {version}"),
        (
            label,
            f"Creative Commons Attribution {long_form} {{{version}|License|Licence}}",
        ),
    ]


LICENSE_NOTICES = (
    (
        "mit",
        """
        [Copyright [(c)] <holder:1-12>] Permission is hereby granted, free of charge, to any person
        obtaining a copy of this software and associated documentation files (the <work:1-3>), to
        deal in the <work:1-3> without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the <work:1-3>,
        and to permit persons to whom the <work:1-3> {is|are} furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [(including the
        next paragraph)] shall be included in all copies or substantial portions [of the Software]
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    ("bsd-2-clause", _BSD % ""),
    ("bsd-3-clause", _BSD % _BSD_ENDORSEMENT_CLAUSE),
    (
        "apache-2.0",
        """
        [Licensed [to <licensee:1-8>] under the] Apache [Software] License, {[Version] 2.0|v2.0}
        [(the "License"); you may not use <work:1-4> except in compliance with the License]
        """,
    ),
    ("gpl-2.0", _GNU_NOTICE % ("General", "2")),
    ("gpl-3.0", _GNU_NOTICE % ("General", "3")),
    ("lgpl-2.1", _GNU_NOTICE % ("Lesser General", "2.1")),
    ("lgpl-3.0", _GNU_NOTICE % ("Lesser General", "3")),
    ("agpl-3.0", _GNU_NOTICE % ("Affero General", "3")),
    ("gpl-2.0", "under [the terms of] the GNU General Public License, {version 2|v2}"),
    ("gpl-3.0", "under [the terms of] the GNU General Public License, {version 3|v3}"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, {v.|version} 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "CC0 {1.0 [Universal]|Public Domain Dedication}"),
    *_build_cc_templates(),
    *_build_cc_templates("sa"),
    *_build_cc_templates("nd"),
    *_build_cc_templates("nc"),
    *_build_cc_templates("nc", "sa"),
    *_build_cc_templates("nc", "nd"),
    ("all-rights-reserved", "[Copyright [(c)] <holder:1-12>] All rights reserved."),
)
