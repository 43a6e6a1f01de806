"""License scan: which licenses a text names, by ordered signature rules.

Every license has a name pattern and a keyword.  ``RULES`` joins the names
with the wordings of ``FORMS``, from a full grant with a version down to the
bare name, which gives a few hundred patterns in order of strength.  Short
names such as SPDX ids count in grants and SPDX lines only, and ``BODIES`` know
licenses by the wording of their own texts and notices, and ``MARKS`` by links and short notes.  A text is
matched only against rules whose keyword it holds.  Where detections overlap,
one that lies inside a stronger detection, or inside a longer one as strong,
is dropped.

Four plain phrases (``PHRASES``) are reported wherever their words stand, also
inside a longer detection.

Patterns match words, not characters: runs of digits, letters a-z and
non-ASCII characters after lower-casing A-Z.  A null or empty text has no
words and no detections.  Repeated rows are scanned each; other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import map_texts
from dockwise.session import table_path

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# label, keyword, name as words; a name may end in a version of its own
LICENSES = [
    ("gpl", "gpl|general public", r"gnu general public licen[cs]e|gnu gpl|gpl(?:v(?=\d))?"),
    ("lgpl", "lgpl|lesser general|library general", r"gnu (?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl(?:v(?=\d))?"),
    ("agpl", "agpl|affero", r"gnu affero general public licen[cs]e|affero gpl|gnu agpl|agpl(?:v(?=\d))?"),
    ("gfdl", "gfdl|free documentation", r"gnu free documentation licen[cs]e|gfdl"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("mit", "mit", r"mit (?:x11 )?licen[cs]e|mit expat licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("mpl", "mozilla|mpl", r"mozilla public licen[cs]e|mpl"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("edl", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cddl", "cddl|common development", r"common development and distribution licen[cs]e|cddl"),
    ("cpl", "common public", r"common public licen[cs]e"),
    ("cpal", "common public attribution", r"common public attribution licen[cs]e"),
    ("eupl", "eupl|european union public", r"european union public licen[cs]e|eupl"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("boost", "boost", r"boost software licen[cs]e"),
    ("unlicense", "unlicense", r"the unlicense|unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python", "python", r"python software foundation licen[cs]e|psf licen[cs]e"),
    ("php", "php", r"php licen[cs]e"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "open database|odbl", r"open (?:data commons )?(?:open )?database licen[cs]e|odbl"),
    ("odc-by", "data commons attribution", r"open data commons attribution licen[cs]e"),
    ("pddl", "public domain dedication and", r"public domain dedication and licen[cs]e"),
    ("ogl", "open government", r"open government licen[cs]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("bsl", "business source", r"business source licen[cs]e"),
    ("sspl", "server side public|sspl", r"server side public licen[cs]e|sspl"),
    ("elastic", "elastic", r"elastic licen[cs]e"),
    ("cc0", "cc0|creative commons zero", r"cc0(?: universal)?|creative commons zero"),
    ("cc-by-nc-nd", "by nc nd|noncommercial noderiv", r"(?:cc|creative commons) by nc nd|creative commons attribution noncommercial noderiv(?:ative)?s"),
    ("cc-by-nc-sa", "by nc sa|noncommercial sharealike", r"(?:cc|creative commons) by nc sa|creative commons attribution noncommercial sharealike"),
    ("cc-by-nc", "by nc|attribution noncommercial", r"(?:cc|creative commons) by nc|creative commons attribution noncommercial"),
    ("cc-by-nd", "by nd|attribution noderiv", r"(?:cc|creative commons) by nd|creative commons attribution noderiv(?:ative)?s"),
    ("cc-by-sa", "by sa|attribution sharealike", r"(?:cc|creative commons) by sa|creative commons attribution sharealike"),
    ("cc-by", "cc by|commons by|commons attribution", r"(?:cc|creative commons) by|creative commons attribution"),
]

# label, keyword, SPDX id or short name as words; they name a license only where the wording says so
SHORT_NAMES = [
    ("mit", "mit", r"mit"),
    ("apache", "apache", r"apache"),
    ("bsd", "bsd", r"0?bsd"),
    ("isc", "isc", r"isc"),
    ("epl", "epl", r"epl"),
    ("cpl", "cpl", r"cpl"),
    ("cpal", "cpal", r"cpal"),
    ("artistic", "artistic", r"artistic"),
    ("zlib", "zlib", r"zlib"),
    ("boost", "bsl", r"bsl(?= 1 0(?: |$))"),
    ("python", "python|psf", r"python|psf"),
    ("php", "php", r"php"),
    ("ruby", "ruby", r"ruby"),
    ("openssl", "openssl", r"openssl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ofl", "ofl", r"ofl"),
    ("odc-by", "odc by", r"odc by"),
    ("pddl", "pddl", r"pddl"),
    ("ogl", "ogl", r"ogl(?: uk)?"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ms-rl", "ms rl", r"ms rl"),
    ("bsl", "busl|bsl", r"busl|bsl(?= 1 1(?: |$))"),
    ("elastic", "elastic", r"elastic"),
]

# label, keyword, wording of a license's own text or notice
BODIES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "with or without fee", r"permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products"),
    ("apache-2.0", "use reproduction and distribution", r"terms and conditions for use reproduction and distribution"),
    ("zlib", "held liable for any damages", r"in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", r"you just do what the fuck you want to"),
    ("cc0", "associated a work with this deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("openssl", "openssl project", r"this product includes software developed by the openssl project"),
    *(
        (label, "redistribute it", rf"you can redistribute it and or modify it under the terms of the gnu {kind}general public licen[cs]e"
        r"(?: as published by the free software foundation (?:either )?version (?P<version>\d+(?: \d+)?))?")
        for label, kind in (("gpl", ""), ("lgpl", "(?:lesser|library) "), ("agpl", "affero "))
    ),
]

# label, keyword, link or short note as words
MARKS = [
    ("cc-by", "creativecommons org", r"creativecommons org licen[cs]es by(?: (?P<version>\d \d))?"),
    ("cc-by-sa", "creativecommons org", r"creativecommons org licen[cs]es by sa(?: (?P<version>\d \d))?"),
    ("cc-by-nd", "creativecommons org", r"creativecommons org licen[cs]es by nd(?: (?P<version>\d \d))?"),
    ("cc-by-nc", "creativecommons org", r"creativecommons org licen[cs]es by nc(?: (?P<version>\d \d))?"),
    ("cc-by-nc-sa", "creativecommons org", r"creativecommons org licen[cs]es by nc sa(?: (?P<version>\d \d))?"),
    ("cc-by-nc-nd", "creativecommons org", r"creativecommons org licen[cs]es by nc nd(?: (?P<version>\d \d))?"),
    ("cc0", "creativecommons org", r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("apache", "apache org", r"apache org licen[cs]es(?: licen[cs]e(?: (?P<version>\d \d))?)?"),
    ("mit", "mit", r"licen[cs]e mit|mit licen[cs]ed"),
    ("apache", "apache", r"licen[cs]e apache|apache licen[cs]ed"),
    ("bsd", "bsd", r"licen[cs]e bsd|bsd licen[cs]ed"),
    ("isc", "isc", r"licen[cs]e isc|isc licen[cs]ed"),
]

VERSION = r"(?: licen[cs]e)?(?: international| unported)?(?: version| v)? ?v?(?P<version>\d+(?: \d+)?)"
GRANT = r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
LISTED = r"(?:spdx licen[cs]e identifier|(?:opensource|spdx|gnu) org licen[cs]es?)"  # an SPDX line or a link

# confidence, wording around a name; strongest first
FORMS = [
    (1.0, r"licen[cs]ed under " + GRANT + r"(?:{name})" + VERSION),
    (1.0, r"(?:released|distributed|available|published|provided|covered|free) (?:for use )?(?:under|by) " + GRANT + r"(?:{name})" + VERSION),
    (0.95, LISTED + r" (?:{name})(?:" + VERSION + r")?"),
    (0.9, r"licen[cs]ed under " + GRANT + r"(?:{name})"),
    (0.9, r"(?:released|distributed|available|published|provided|covered|free) (?:for use )?(?:under|by) " + GRANT + r"(?:{name})"),
    (0.8, r"(?:{name})" + VERSION),
    (0.6, r"(?:{name})"),
]


# strength as in FORMS, wording around a short name
SHORT_FORMS = [
    (0, r"licen[cs]ed under " + GRANT + r"(?:{name})" + VERSION),
    (1, r"(?:released|distributed|available|published|provided|covered) (?:for use )?under " + GRANT + r"(?:{name})" + VERSION),
    (2, LISTED + r" (?:{name})(?:" + VERSION + r")?"),
    (3, r"licen[cs]ed under " + GRANT + r"(?:{name})"),
    (4, r"(?:released|distributed|available|published|provided|covered) (?:for use )?under " + GRANT + r"(?:{name})"),
]
BODY_STRENGTH = 2


class Rule(NamedTuple):
    strength: int  # 0 is strongest
    confidence: float
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


def words_pattern(text: str) -> re.Pattern[bytes]:
    """A pattern that begins and ends with whole words."""
    return re.compile(rf"(?<![^ ])(?:{text})(?![^ ])".encode())


def rule(strength: int, label: str, keyword: str, text: str) -> Rule:
    return Rule(strength, FORMS[strength][0], label, tuple(k.encode() for k in keyword.split("|")), words_pattern(text))


RULES = [
    *(rule(i, label, keyword, form.replace("{name}", name)) for i, (_, form) in enumerate(FORMS) for label, keyword, name in LICENSES),
    *(rule(i, label, keyword, form.replace("{name}", name)) for i, form in SHORT_FORMS for label, keyword, name in SHORT_NAMES),
    rule(5, "apache", "apache", r"apache (?:v(?:ersion)? ?)?(?P<version>[12] [01])"),
    *(rule(BODY_STRENGTH, *known) for known in (*BODIES, *MARKS)),
]
KEYWORDS = sorted({k for rule in RULES for k in rule.keywords})
PLACES = [(phrase.encode(), words_pattern(phrase), label) for phrase, label in PHRASES.items()]

# Bytes outside words as spaces, A-Z as a-z.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


class Detection(NamedTuple):
    begin: int  # in words
    end: int
    label: str
    confidence: float


def strongest(found: list[tuple[int, int, int, str, float]]) -> list[tuple[int, int, int, str, float]]:
    """The (begin, end, strength, ...) that lie inside no stronger detection and no longer one as strong."""
    reach = [-1] * len(FORMS)
    kept = []
    for one in sorted(found, key=lambda d: (d[0], -d[1], d[2])):
        if max(reach[: one[2] + 1]) < one[1]:
            kept.append(one)
        reach[one[2]] = max(reach[one[2]], one[1])
    return kept


def scan(text: bytes | None) -> tuple[int, list[Detection], list[Detection]]:
    """(words, places of the plain phrases, detections) of a text."""
    words = (text or b"").translate(WORD_BYTES).split()
    line = b" ".join(words)
    present = {k for k in KEYWORDS if k in line}
    if not present:
        return len(words), [], []
    phrases = [(m.start(), m.end(), -1, label, 1.0) for p, pattern, label in PLACES if p in line for m in pattern.finditer(line)]
    found = []
    for rule in RULES:
        if not present.isdisjoint(rule.keywords):
            for m in rule.pattern.finditer(line):
                version = m.groupdict().get("version")
                label = rule.label + (f"-{version.decode().replace(' ', '.')}" if version else "")
                found.append((m.start(), m.end(), rule.strength, label, rule.confidence))
    at = before = 0
    placed: tuple[list[Detection], list[Detection]] = ([], [])
    for begin, end, strength, label, confidence in sorted(phrases + strongest(found)):
        before += line.count(b" ", at, begin)  # words up to here, counted once over the text
        at = begin
        placed[strength >= 0].append(Detection(before, before + 1 + line.count(b" ", begin, end), label, confidence))
    return len(words), *placed


DETECTION = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())])


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [scan(t.as_py()) for t in batch.column(1)]
        listed = (pa.array([[d._asdict() for d in r[i]] for r in rows], pa.list_(DETECTION)) for i in (1, 2))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r[0] for r in rows], pa.int64()), *listed],
            names=["doc_id", "n_words", "phrases", "detections"],
        )


def license_detections(documents: DataFrame) -> DataFrame:
    """Per document: n_words, the places of plain phrases, and detections, each (begin, end, label, confidence)."""
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    spans = "array<struct<begin:bigint,end:bigint,label:string,confidence:double>>"
    return map_texts(
        rows,
        scan_batches,
        f"doc_id {dict(rows.dtypes)['doc_id']}, n_words bigint, phrases {spans}, detections {spans}",
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licenses, with the surest detection's confidence as score."""
    return license_detections(spark.read.parquet(table_path(data_dir, "documents"))).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(phrases) AS BIGINT) AS n_base",
        "array_min(phrases.begin) AS first_word",
        "array_max(phrases.begin) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(concat(phrases.label, detections.label))), ',') AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
        "detections",
    )
