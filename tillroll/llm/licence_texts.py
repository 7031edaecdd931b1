"""Licence notices to look for, and phrases that name a licence."""

#: Label of each phrase that names a licence by itself.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Creative Commons licences by the code and the name of their terms.
_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _creative_commons(code: str, name: str) -> list[str]:
    """The short ways to state one of these licences, with a version or as a licence."""
    spellings = (f"CC {code}", f"Creative Commons {name}", f"Creative Commons {name.replace('Alike', ' Alike')}")
    stated = [f"{spelling} {version}" for spelling in spellings for version in _VERSIONS]
    return list(dict.fromkeys([*stated, *(f"{spelling} license" for spelling in spellings), f"licensed under CC {code}"]))


def _gnu(name: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version."
    )


#: Notices as their licences ask to reproduce them, by label; some have several forms.
NOTICES = {
    "mit-notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "isc-notice": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-notice": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."
    ),
    "apache-notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at"
    ),
    "gpl-notice": _gnu("General"),
    "lgpl-notice": _gnu("Lesser General"),
    "agpl-notice": _gnu("Affero General"),
    "mpl-notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"
    ),
    **{f"cc-{code}": _creative_commons(code, name) for code, name in _TERMS.items()},
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "all-rights-reserved": "All rights reserved",
}
