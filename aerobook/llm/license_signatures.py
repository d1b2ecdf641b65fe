"""Signatures of software and content licences.

One rule per line: tier | label | keyword | pattern. Patterns are matched
against a text's words (letters and digits, lower case) joined by single
spaces, and cover whole words. The keyword is a plain string that every match
contains. Rules of tier 1 are sentences of a licence's own text or formal
identifiers, tier 2 names with a version, tier 3 plain names, tier 4 hints
that say little about the terms.
"""

SIGNATURES = """
1 | mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software
1 | mit | without restriction including | deal in the software without restriction including without limitation the rights
1 | mit | spdx | spdx license identifier mit
1 | mit-0 | spdx | spdx license identifier mit 0
1 | apache-2.0 | in compliance with the license | you may not use this file except in compliance with the license
1 | apache-2.0 | apache org licenses | www apache org licenses license 2 0( txt| html)?
1 | apache-2.0 | without warranties or conditions | distributed on an as is basis without warranties or conditions of any kind
1 | apache-2.0 | spdx | spdx license identifier apache 2 0
1 | gpl-2.0-or-later | gnu general public license | gnu general public license as published by the free software foundation either version 2 of the license
1 | gpl-3.0-or-later | gnu general public license | gnu general public license as published by the free software foundation either version 3 of the license
1 | gpl-2.0-only | spdx | spdx license identifier gpl 2 0( only)?
1 | gpl-2.0-or-later | spdx | spdx license identifier gpl 2 0 or later
1 | gpl-3.0-only | spdx | spdx license identifier gpl 3 0( only)?
1 | gpl-3.0-or-later | spdx | spdx license identifier gpl 3 0 or later
1 | lgpl-2.1 | spdx | spdx license identifier lgpl 2 1( only| or later)?
1 | lgpl-3.0 | spdx | spdx license identifier lgpl 3 0( only| or later)?
1 | agpl-3.0 | spdx | spdx license identifier agpl 3 0( only| or later)?
1 | bsd-2-clause | spdx | spdx license identifier bsd 2 clause
1 | bsd-3-clause | spdx | spdx license identifier bsd 3 clause
1 | 0bsd | spdx | spdx license identifier 0bsd
1 | isc | spdx | spdx license identifier isc
1 | mpl-2.0 | spdx | spdx license identifier mpl 2 0
1 | epl-2.0 | spdx | spdx license identifier epl 2 0
1 | unlicense | spdx | spdx license identifier unlicense
1 | cc0-1.0 | spdx | spdx license identifier cc0 1 0
1 | cc-by-4.0 | spdx | spdx license identifier cc by 4 0
1 | cc-by-sa-4.0 | spdx | spdx license identifier cc by sa 4 0
1 | bsd | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
1 | bsd | redistributions of source code | redistributions of source code must retain the above copyright notice
1 | bsd | redistributions in binary form | redistributions in binary form must reproduce the above copyright notice
1 | bsd-3-clause | endorse or promote products | may be used to endorse or promote products derived from this software
1 | bsd-4-clause | all advertising materials | all advertising materials mentioning features or use of this software must display
1 | isc | fee is hereby granted | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
1 | mpl-2.0 | mozilla public license | this source code form is subject to the terms of the mozilla public license v 2 0
1 | mpl-2.0 | mozilla org mpl | (www )?mozilla org mpl 2 0
1 | unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
1 | unlicense | unlicense org | (www )?unlicense org
1 | zlib | altered source versions | altered source versions must be plainly marked as such
1 | zlib | misrepresented | the origin of this software must not be misrepresented
1 | wtfpl | do what the fuck | do what the fuck you want to( public license)?
1 | bsl-1.0 | boost org license | (www )?boost org license 1 0( txt)?
1 | bsl-1.0 | boost software license | distributed under the boost software license version 1 0
1 | lgpl | gnu lesser general | gnu lesser general public license as published by the free software foundation
1 | lgpl | gnu library general | gnu library general public license as published by the free software foundation
1 | agpl | gnu affero general | gnu affero general public license as published by the free software foundation
1 | gpl | received a copy of the gnu | you should have received a copy of the gnu general public license
1 | lgpl | received a copy of the gnu | you should have received a copy of the gnu (lesser|library) general public license
1 | agpl | received a copy of the gnu | you should have received a copy of the gnu affero general public license
1 | gpl | www gnu org licenses | www gnu org licenses gpl( [23] 0)?( html| txt)?
1 | lgpl | www gnu org licenses | www gnu org licenses lgpl( [23] [01])?( html| txt)?
1 | agpl | www gnu org licenses | www gnu org licenses agpl( 3 0)?( html| txt)?
1 | gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
1 | cc0-1.0 | creativecommons org publicdomain | creativecommons org publicdomain zero 1 0
1 | cc-pdm | creativecommons org publicdomain | creativecommons org publicdomain mark 1 0
1 | cc-by | creativecommons org licenses | creativecommons org licenses by [1-4] [05]
1 | cc-by-sa | creativecommons org licenses | creativecommons org licenses by sa [1-4] [05]
1 | cc-by-nc | creativecommons org licenses | creativecommons org licenses by nc [1-4] [05]
1 | cc-by-nd | creativecommons org licenses | creativecommons org licenses by nd [1-4] [05]
1 | cc-by-nc-sa | creativecommons org licenses | creativecommons org licenses by nc sa [1-4] [05]
1 | cc-by-nc-nd | creativecommons org licenses | creativecommons org licenses by nc nd [1-4] [05]
1 | ofl-1.1 | sil open font | this font software is licensed under the sil open font license version 1 1
1 | ofl | scripts sil org | scripts sil org ofl
1 | epl | eclipse public license | accompanying materials are made available under the terms of the eclipse public license
1 | cddl | and distribution license | subject to the terms of the common development and distribution license
1 | ms-pl | this license governs | this license governs use of the accompanying software
1 | python-2.0 | psf is making | psf is making python available to licensee on an as is basis
1 | openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
1 | php-3.01 | php net software | this product includes php software freely available from http www php net software
1 | json | good not evil | the software shall be used for good not evil
1 | beerware | buy me a beer | you can buy me a beer in return
1 | artistic | artistic license | you may distribute (this|it) under the terms of either the gnu general public license or the artistic license
1 | proprietary | reproduced distributed or transmitted | no part of this (publication|document|work) may be reproduced distributed or transmitted
1 | proprietary | confidential and proprietary | this (software|document|material) is confidential and proprietary
2 | mit | mit license | (released|licensed|distributed|available|published) under (the|an) mit license
2 | mit | mit x11 license | mit x11 license
2 | mit | expat license | expat license
2 | x11 | x11 license | x11 license
2 | apache-1.0 | apache | apache( software)? license( version)? 1 0
2 | apache-1.1 | apache | apache( software)? license( version)? 1 1
2 | apache-2.0 | apache | apache( software)? license( version| v)? 2( 0)?
2 | apache-2.0 | apache 2 | apache 2( 0)?( license)?
2 | gpl-1.0 | general public license | (gnu )?general public license( version| v)? 1( 0)?
2 | gpl-2.0 | general public license | (gnu )?general public license( version| v)? 2( 0)?
2 | gpl-3.0 | general public license | (gnu )?general public license( version| v)? 3( 0)?
2 | gpl-2.0 | general public license | (gnu )?general public license v2( 0)?
2 | gpl-3.0 | general public license | (gnu )?general public license v3( 0)?
2 | gpl-2.0 | gpl | (gnu )?gpl( version| v)? 2( 0)?
2 | gpl-3.0 | gpl | (gnu )?gpl( version| v)? 3( 0)?
2 | gpl-2.0 | gplv2 | gplv2( only)?
2 | gpl-3.0 | gplv3 | gplv3( only)?
2 | gpl-2.0-or-later | gpl | (gpl v2|gplv2|gpl 2 0) or later
2 | gpl-3.0-or-later | gpl | (gpl v3|gplv3|gpl 3 0) or later
2 | lgpl-2.0 | library general public | (gnu )?library general public license( version| v)? 2( 0)?
2 | lgpl-2.1 | lesser general public | (gnu )?lesser general public license( version| v)? 2 1
2 | lgpl-3.0 | lesser general public | (gnu )?lesser general public license( version| v)? 3( 0)?
2 | lgpl-2.1 | lgpl | lgpl( version| v)? 2 1
2 | lgpl-3.0 | lgpl | lgpl( version| v)? 3( 0)?
2 | lgpl-2.1 | lgplv2 | lgplv2( 1)?
2 | lgpl-3.0 | lgplv3 | lgplv3
2 | agpl-3.0 | affero general public | (gnu )?affero general public license( version| v)? 3( 0)?
2 | agpl-3.0 | agpl | agpl( version| v)? 3( 0)?
2 | agpl-3.0 | agplv3 | agplv3
2 | gfdl-1.1 | free documentation license | (gnu )?free documentation license( version)? 1 1
2 | gfdl-1.2 | free documentation license | (gnu )?free documentation license( version)? 1 2
2 | gfdl-1.3 | free documentation license | (gnu )?free documentation license( version)? 1 3
2 | mpl-1.0 | mozilla public license | mozilla public license( version| v)? 1 0
2 | mpl-1.1 | mozilla public license | mozilla public license( version| v)? 1 1
2 | mpl-2.0 | mozilla public license | mozilla public license( version| v)? 2 0
2 | epl-1.0 | eclipse public license | eclipse public license( version| v)? 1 0
2 | epl-2.0 | eclipse public license | eclipse public license( version| v)? 2 0
2 | edl-1.0 | eclipse distribution license | eclipse distribution license( version| v)? 1 0
2 | cpl-1.0 | common public license | common public license( version| v)? 1 0
2 | ipl-1.0 | ibm public license | ibm public license( version| v)? 1 0
2 | cddl-1.0 | and distribution license | common development and distribution license( version)? 1 0
2 | cddl-1.1 | and distribution license | common development and distribution license( version)? 1 1
2 | bsd-2-clause | bsd | (2|two) clause bsd( license)?
2 | bsd-3-clause | bsd | (3|three) clause bsd( license)?
2 | bsd-4-clause | bsd | (4|four) clause bsd( license)?
2 | bsd-2-clause | bsd 2 clause | bsd 2 clause( license)?
2 | bsd-3-clause | bsd 3 clause | bsd 3 clause( license)?
2 | bsd-4-clause | bsd 4 clause | bsd 4 clause( license)?
2 | bsd-2-clause | simplified bsd | simplified bsd license
2 | bsd-2-clause | freebsd license | freebsd license
2 | bsd-3-clause | new bsd license | new bsd license
2 | bsd-3-clause | modified bsd | modified bsd license
2 | bsd-3-clause | revised bsd | revised bsd license
2 | bsd-4-clause | original bsd | original bsd license
2 | 0bsd | zero clause bsd | zero clause bsd( license)?
2 | bsl-1.0 | boost software license | boost software license( version)? 1 0
2 | busl-1.1 | business source license | business source license( version)? 1 1
2 | sspl-1.0 | server side public | server side public license( version| v)? 1
2 | elastic-2.0 | elastic license | elastic license( version| v)? 2( 0)?
2 | osl-3.0 | open software license | open software license( version| v)? 3 0
2 | afl-3.0 | academic free license | academic free license( version| v)? 3 0
2 | artistic-1.0 | artistic license | artistic license( version)? 1 0
2 | artistic-2.0 | artistic license | artistic license( version)? 2 0
2 | eupl-1.1 | european union public | european union public licen[cs]e( version| v)? 1 1
2 | eupl-1.2 | european union public | european union public licen[cs]e( version| v)? 1 2
2 | eupl | eupl | eupl( 1 [12])?
2 | ofl-1.1 | open font license | (sil )?open font license( version)? 1 1
2 | lppl-1.3 | latex project public | latex project public license( version)? 1 3c?
2 | zpl-2.1 | zope public license | zope public license( version)? 2 1
2 | upl-1.0 | universal permissive | universal permissive license( version| v)? 1 0
2 | cecill-2.1 | cecill | cecill( free software license agreement)?( version| v)? 2 1
2 | cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
2 | cc0-1.0 | creative commons zero | creative commons zero( v)?( 1 0)?
2 | cc-by-4.0 | cc by 4 0 | cc by 4 0
2 | cc-by-3.0 | cc by 3 0 | cc by 3 0
2 | cc-by-2.0 | cc by 2 | cc by 2 [05]
2 | cc-by-sa-4.0 | cc by sa 4 0 | cc by sa 4 0
2 | cc-by-sa-3.0 | cc by sa 3 0 | cc by sa 3 0
2 | cc-by-sa-2.0 | cc by sa 2 | cc by sa 2 [05]
2 | cc-by-nc-4.0 | cc by nc 4 0 | cc by nc 4 0
2 | cc-by-nc-3.0 | cc by nc 3 0 | cc by nc 3 0
2 | cc-by-nd-4.0 | cc by nd 4 0 | cc by nd 4 0
2 | cc-by-nd-3.0 | cc by nd 3 0 | cc by nd 3 0
2 | cc-by-nc-sa-4.0 | cc by nc sa 4 0 | cc by nc sa 4 0
2 | cc-by-nc-sa-3.0 | cc by nc sa 3 0 | cc by nc sa 3 0
2 | cc-by-nc-nd-4.0 | cc by nc nd 4 0 | cc by nc nd 4 0
2 | cc-by-nc-nd-3.0 | cc by nc nd 3 0 | cc by nc nd 3 0
2 | cc-by | creative commons attribution | creative commons attribution( license)?( [1-4] [05])?( international| unported| generic)?
2 | cc-by-sa | creative commons | creative commons attribution share ?alike( license)?( [1-4] [05])?( international| unported| generic)?
2 | cc-by-nc | creative commons | creative commons attribution non ?commercial( license)?( [1-4] [05])?( international| unported| generic)?
2 | cc-by-nd | creative commons | creative commons attribution no ?deriv(s|atives)( license)?( [1-4] [05])?( international| unported| generic)?
2 | cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike( license)?( [1-4] [05])?( international| unported| generic)?
2 | cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(s|atives)( license)?( [1-4] [05])?( international| unported| generic)?
2 | odbl-1.0 | open database license | open database license( version| v)?( 1 0)?
2 | odc-by-1.0 | open data commons attribution | open data commons attribution license( version| v)?( 1 0)?
2 | pddl-1.0 | public domain | public domain dedication and license( version| v)?( 1 0)?
2 | ogl-3.0 | open government licen | open government licen[cs]e( version| v)? 3 0
2 | ogl-2.0 | open government licen | open government licen[cs]e( version| v)? 2 0
2 | etalab-2.0 | etalab | (licence ouverte )?etalab( 2 0)?
2 | openrail | openrail | (creativeml |bigscience )?openrail( m)?( license)?
3 | lgpl | lesser general public | (gnu )?lesser general public license
3 | lgpl | library general public | (gnu )?library general public license
3 | agpl | affero general public | (gnu )?affero general public license
3 | gpl | gnu | gnu general public license
3 | gpl | gnu gpl | gnu gpl
3 | gpl | gpl licen | gpl licen(se|sed)
3 | lgpl | lgpl | lgpl
3 | agpl | agpl | agpl
3 | gfdl | free documentation license | (gnu )?free documentation license
3 | gfdl | gfdl | gfdl
3 | bsd | bsd license | bsd( style)? license
3 | bsd | bsd licensed | bsd licensed
3 | mit | mit licensed | mit licensed
3 | apache | apache licensed | apache licensed
3 | isc | isc license | isc license
3 | zlib | zlib | zlib( libpng)? license
3 | libpng | libpng license | libpng license
3 | mpl | mozilla public license | mozilla public license
3 | epl | eclipse public license | eclipse public license
3 | cddl | cddl | cddl
3 | artistic | artistic license | (perl )?artistic license
3 | python | python software foundation license | python software foundation license
3 | php | php license | php license
3 | ruby | ruby license | ruby license
3 | openssl | openssl license | openssl license
3 | ncsa | university of illinois | university of illinois( ncsa)? open source license
3 | ms-pl | microsoft public license | microsoft public license
3 | ms-rl | microsoft reciprocal license | microsoft reciprocal license
3 | eupl | european union public | european union public licen[cs]e
3 | ofl | open font license | (sil )?open font license
3 | bsl | boost software license | boost software license
3 | busl | business source license | business source license
3 | sspl | server side public | server side public license
3 | unlicense | unlicense | (the )?unlicense( license)?
3 | cc | creative commons | creative commons( license)?
3 | ogl | open government licen | open government licen[cs]e
3 | public-domain | public domain | (released |dedicated |placed )?(in|into|to) the public domain
3 | public-domain | public domain | public domain( work| dedication)?
4 | proprietary | all rights reserved | all rights reserved
4 | proprietary | proprietary license | proprietary license
4 | eula | end user license | end user license agreement
4 | eula | eula | eula
4 | copyright | copyright | copyright( c)? (19|20)[0-9][0-9]
4 | copyright | copyright notice | copyright notice
4 | open-source | open source license | open source license
4 | free-software | free software license | free software license
4 | royalty-free | royalty free | royalty free( license)?
4 | dual | dual licensed | dual licensed
4 | permissive | permissive license | permissive license
4 | copyleft | copyleft | copyleft( license)?
4 | as-is | provided as is | provided as is( without warranty)?
"""
