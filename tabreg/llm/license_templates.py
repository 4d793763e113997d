"""Notices that name a licence, by family: the usual wording of each in a sentence or two."""

TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is distributed under the terms of the Apache License 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "Released under the GPL v2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL."],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License.",
        "Released under the AGPL."],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0."],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This text is available under the Creative Commons Attribution-ShareAlike License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": [
        "Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work is dedicated to the public domain."],
    "all rights reserved": [
        "All rights reserved.",
        "Copyright 2020 by the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher."],
}

#: Patterns of the short identifiers that tags give for each family.
IDENTIFIERS = {
    "Apache-2.0": r"Apache-2\.0", "MIT": "MIT", "GPL": r"GPL-[\d.]+.*", "LGPL": r"LGPL-[\d.]+.*", "AGPL": r"AGPL-[\d.]+.*",
    "BSD": r"BSD-\d-Clause", "MPL-2.0": r"MPL-2\.0", "CC-BY": r"CC-BY-[\d.]+", "CC-BY-SA": r"CC-BY-SA-[\d.]+",
    "CC-BY-NC": r"CC-BY-NC-[\d.]+", "CC0": r"CC0-1\.0",
}

#: Notices of other licences, from which the unknown class is learned. ``{}`` is any name.
OTHER_NOTICES = [
    "Licensed under the {} License, version 2.0.", "Licensed under the {} Public License.", "Licensed under the {} Public Licence.",
    "Licensed under the {} Public Licence, version 3.",
    "Released under the {} License.", "Released under the {} licence.", "Distributed under the terms of the {} License.",
    "This font is licensed under the {} Open Font License, version 1.1.", "This data is made available under the {} Database License.",
    "Use of this material is subject to the terms of the {} licence agreement.", "This content is shared under the terms of its own license.",
    "This is free and unencumbered software released into the public domain.",
]
