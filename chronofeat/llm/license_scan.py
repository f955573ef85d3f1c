"""Find licence notices in texts: exact phrases, and an exact set-similarity join.

The join looks for blocks of text that contain most words of a known notice, in
any order, among them those that tell the licence from others. A block is a line, or a run of words about as long as the notice,
since notices are often wrapped over several lines. Notice words are ordered by
how many documents hold them, rarest first. A block with the needed share of a
notice's words must hold one of its first few (the prefix), and only such blocks
are compared further.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.frames import without

#: Runs of letters and digits; every character outside ASCII counts as a letter.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same runs in text that is not lower-cased.
ANY_CASE_TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short forms and opening lines of widespread licences, by the label they add.
NOTICES = {
    "agpl-notice": "licensed under the gnu affero general public license version",
    "apache-notice": "licensed under the apache license version",
    "bsd-license": "released under the bsd license",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by": "licensed under cc by",
    "cc-by-nc": "licensed under cc by nc",
    "cc-by-nc-sa": "licensed under cc by nc sa",
    "cc-by-sa": "licensed under cc by sa",
    "cc-notice": "licensed under a creative commons attribution license",
    "gpl-notice": "licensed under the gnu general public license version",
    "lgpl-notice": "licensed under the gnu lesser general public license version",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "released under the mit license",
    "mpl-notice": "subject to the terms of the mozilla public license",
}
#: Words that tell one licence from the others. A block without them is another's notice, however much else they share.
TELLING_WORDS = {
    "agpl-notice": "affero",
    "apache-notice": "apache",
    "bsd-license": "bsd",
    "cc-by": "cc by",
    "cc-by-nc": "cc by nc",
    "cc-by-nc-sa": "cc by nc sa",
    "cc-by-sa": "cc by sa",
    "cc-notice": "creative commons",
    "gpl-notice": "gnu",
    "lgpl-notice": "lesser",
    "mit-notice": "mit",
    "mpl-notice": "mozilla",
}
#: Words behind a run that may still name another variant of its licence, as NC in CC BY-NC.
BEHIND = 2
SCAN_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def rarest_first(docs: DataFrame, words: set[str]) -> list[str]:
    """``words`` ordered by the number of documents that hold them, over all documents."""
    known = F.array(*map(F.lit, sorted(words)))
    found = docs.select(F.explode(F.array_intersect(known, _tokens(F.col("text")))).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in found.collect()}  # at most the notices' own words
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def other_words(label: str, notices: dict[str, str]) -> set[str]:
    """Words that turn a notice into another one: those that longer notices add to all of its words."""
    own = set(notices[label].split())
    return {word for text in notices.values() if own < set(text.split()) for word in text.split()} - own


def _places(words: Column, phrase: str) -> Column:
    """Numbers of the words at which the phrase starts."""
    last, *before = reversed(phrase.split())
    n = len(before)

    def here(word: Column, at: Column) -> Column:
        match = word == last
        for back, other in enumerate(before, 1):
            match &= F.get(words, at - back) == other
        return F.when(match, at - n)

    return F.filter(F.transform(words, here), lambda at: at.isNotNull())


def scan_licenses(docs: DataFrame, threshold: float = 0.8, notices: dict[str, str] | None = None) -> DataFrame:
    """Return every document with the licences it names.

    ``n_base`` counts all places of the phrases in ``PHRASES``, ``first_word``
    and ``last_word`` are the smallest and largest word at which one starts
    (null if none), ``base_labels`` their labels. ``labels`` adds those of
    notices of which one block holds at least ``threshold`` of the distinct
    words: a line, or a run of words across lines that is no longer than the
    notice's number of words divided by ``threshold``. The block must hold all of
    the notice's ``TELLING_WORDS`` and none that make it another notice.
    ``score`` is the largest such share, 1 for a phrase and 0 if nothing is found. Labels are distinct, sorted and joined by commas. Null text is
    empty. The other columns of ``docs`` are dropped, but for ``doc_id``.
    """
    notices = NOTICES if notices is None else notices
    sets = {label: set(text.split()) for label, text in notices.items()}
    telling = {label: TELLING_WORDS.get(label, "").split() for label in notices}
    # Any order that all blocks share will do; with telling words first, one of them finds all blocks of its notice.
    first_words = {word for words in telling.values() for word in words}
    order = sorted(rarest_first(docs, set().union(*sets.values())) if sets else [], key=lambda word: word not in first_words)
    rank = {word: n for n, word in enumerate(order)}
    rows, longest = [], 1
    for label, words in sets.items():
        need = ceil(threshold * len(words) - 1e-9)
        ranked = sorted(words, key=rank.__getitem__)
        run = int(len(notices[label].split()) / threshold + 1e-9)
        longest = max(longest, run + BEHIND)
        prefix = ranked[:1] if telling[label] else ranked[: len(words) - need + 1]
        rows += [(word, n, label, ranked, telling[label], sorted(other_words(label, notices)), need, run) for n, word in enumerate(prefix)]
    spark = docs.sparkSession
    index = spark.createDataFrame(
        rows, "word string, place int, label string, notice array<string>, telling array<string>, others array<string>, need int, run int"
    )

    text = F.coalesce(F.col("text"), F.lit(""))
    low = F.lower(text)
    named = low.contains("license") & (low.contains("mit") | low.contains("apache") | low.contains("general"))
    words = F.when(named, _tokens(text)).otherwise(F.array().cast("array<string>"))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).select(
        "row",
        "doc_id",
        F.regexp_count("text", F.lit(ANY_CASE_TOKEN)).cast("long").alias("n_words"),
        *[_places(words, phrase).alias(label) for phrase, label in PHRASES.items()],
        _candidate_blocks(text, sorted({row[0] for row in rows}), order, longest).alias("blocks"),
    )
    lines = numbered.withColumn("block", F.explode_outer("blocks")).select("*", "block.line", "block.stretch").drop("blocks", "block")
    probes = lines.withColumn("word", F.explode_outer("line"))

    def held_by(words: Column, behind: Column) -> Column:
        own = (F.size(F.array_intersect(words, "telling")) == F.size("telling")) & ~F.arrays_overlap(behind, "others")
        return F.when(own, F.size(F.array_intersect(words, "notice"))).otherwise(0)

    held = F.size(F.array_intersect("line", "notice"))
    # Words left in the line and in the notice from this one on, in the common order.
    reach = F.least(F.size("line") - F.array_position("line", F.col("word")) + 1, F.size("notice") - F.col("place"))
    first_common = F.get(F.array_intersect("notice", "line"), F.lit(0)) == F.col("word")
    similar = (F.size("line") >= F.col("need")) & first_common & (reach >= F.col("need")) & (held >= F.col("need"))
    # Of a stretch, the run of the notice's length that holds most of its words counts.
    runs = F.transform(
        "stretch", lambda _, at: held_by(F.slice("stretch", at + 1, F.col("run")), F.slice("stretch", at + 1, F.col("run") + BEHIND))
    )
    most = F.when(similar, F.when(F.col("stretch").isNull(), held_by(F.col("line"), F.col("line"))).otherwise(F.array_max(runs)))
    joined = (
        probes.join(F.broadcast(index), "word", "left")  # a few rows for each notice
        .withColumn("share", F.when(most >= F.col("need"), most / F.size("notice")))
    )
    found = joined.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        *[F.first(label).alias(label) for label in PHRASES.values()],
        F.collect_set(F.when(F.col("share").isNotNull(), F.col("label"))).alias("notices"),
        F.max("share").alias("share"),
    )
    base = F.concat(*PHRASES.values())
    base_labels = F.filter(F.array(*[F.when(F.size(x) > 0, F.lit(x)) for x in PHRASES.values()]), lambda x: x.isNotNull())
    return without(found, SCAN_COLUMNS[1:]).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, "notices")), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _candidate_blocks(text: Column, prefix: list[str], order: list[str], longest: int) -> Column:
    """Notice words, rarest first, of each line and each stretch of words that holds a prefix word.

    Stretches cover texts of several lines. They are twice as long as the
    longest run and overlap by half, so that each run lies within one; their
    words are kept in the order of the text.
    """
    if not prefix:
        return F.array().cast("array<struct<line:array<string>,stretch:array<string>>>")
    any_prefix = F.lit("(?i)" + "|".join(prefix))
    known, first = F.array(*map(F.lit, order)), F.array(*map(F.lit, prefix))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, any_prefix))
    of_lines = F.transform(
        lines,
        lambda line: F.struct(F.array_intersect(known, _tokens(line)).alias("line"), F.lit(None).cast("array<string>").alias("stretch")),
    )

    def stretches(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(longest))
        return F.filter(F.transform(starts, lambda at: F.slice(words, at, 2 * longest)), lambda part: F.arrays_overlap(part, first))

    whole_word = F.lit(rf"(?i)(?<!{ANY_CASE_TOKEN[:-1]})(?:{'|'.join(prefix)})(?!{ANY_CASE_TOKEN[:-1]})")
    wrapped = text.contains("\n") & F.regexp_like(text, whole_word)
    # The words pass through an array of one, so that they are split once and not for each stretch.
    found = F.flatten(F.transform(F.filter(F.array(text), lambda _: wrapped), lambda own: F.flatten(F.transform(F.array(_tokens(own)), stretches))))
    of_stretches = F.transform(found, lambda part: F.struct(F.array_intersect(known, part).alias("line"), part.alias("stretch")))
    return F.concat(of_lines, of_stretches)
