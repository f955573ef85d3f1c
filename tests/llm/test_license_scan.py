import re

from chronofeat.llm.license_scan import NOTICES, PHRASES, TELLING_WORDS, other_words, scan_licenses

BSD = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"


def expected(text):
    """Brute force: every place of every phrase, and every line and run of words against every notice."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    low = (text or "").lower()
    words = re.findall(pattern, low)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += found
        labels |= {label} if found else set()
    more, share = set(labels), 1.0 if places else 0.0
    lines = [(set(re.findall(pattern, line)),) * 2 for line in low.split("\n")]
    for label, notice in NOTICES.items():
        length = int(len(notice.split()) / 0.8)
        telling, others = set(TELLING_WORDS.get(label, "").split()), other_words(label, NOTICES)
        for held, around in lines + [(set(words[at : at + length]), set(words[at : at + length + 2])) for at in range(len(words))]:
            if not telling <= held or others & around:
                continue
            part = len(held & set(notice.split())) / len(set(notice.split()))
            if part >= 0.8:
                more.add(label)
                share = max(share, part)
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(labels)), ",".join(sorted(more)), round(share, 9)


def test_matches_brute_force(odd_docs, make_docs):
    texts = [
        "Released under the MIT License. MIT license mit LICENSE",
        "General\nPublic license, apache-license; Éapache license",
        "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
        "Permission is granted, free of charge, to any person obtaining a copy of software: hereby this",
        "mit licence; mitlicense; the general public",
        "this work is licensed\nunder the gnu general public license, version 3",
        "license under licensed the version gnu general mit",
        BSD,
        "some words before it\n" * 30 + BSD.replace("\n", "\n# ") + "\nand more after it" * 30,
        "Permission is hereby granted,\nfree of charge, to any\nperson obtaining a copy\nof this software",
        "licensed\n" + "under one of many\n" * 9 + "cc\nby",
    ]
    docs = odd_docs.union(make_docs([(100 + n, text) for n, text in enumerate(texts)]))
    got = [(r["text"], r) for r in scan_licenses(docs).join(docs.where("doc_id >= 2 and doc_id != 7"), "doc_id").collect()]
    assert len(got) == 5 + len(texts)
    for text, r in got:
        row = (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"], round(r["score"], 9))
        assert row == expected(text), text
    assert scan_licenses(docs).count() == docs.count()
    assert scan_licenses(docs.limit(0)).count() == 0


def test_finds_notices_wrapped_over_lines(make_docs):
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(make_docs([(1, BSD), (2, BSD.replace(" ", "\n")), (3, BSD[:66])])).collect()}
    assert found == {1: "bsd-notice", 2: "bsd-notice", 3: ""}


def test_each_licence_gets_only_its_own_labels(make_docs):
    labelled = {
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-notice",
        "Licensed under the GNU\nGeneral Public License, version 3": "gpl,gpl-notice",
        "Licensed under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-notice",
        "This program is licensed under the GNU Affero\nGeneral Public License version 3": "agpl-notice,gpl",
        "Subject to the terms of the GNU General Public License": "gpl",
        "Subject to the terms of the Mozilla Public License, v. 2.0": "mpl-notice",
        "Licensed under the Apache License, Version 2.0": "apache,apache-notice",
        "Released under the BSD license": "bsd-license",
        "Released under the MIT license": "mit,mit-notice",
        "Licensed under CC BY 4.0": "cc-by",
        "This text is licensed\nunder CC BY-SA 4.0": "cc-by-sa",
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "This text is licensed\nunder CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "Licensed under a Creative Commons Attribution license": "cc-notice",
        "Licensed under the terms of the public license, version 1": "",
    }
    docs = make_docs(list(enumerate(labelled)))
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()}
    assert {text: found[n] for n, text in enumerate(labelled)} == labelled
