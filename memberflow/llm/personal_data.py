"""Personal data in texts: known forms, and identifiers found by the words before them.

Addresses, cards and phone numbers of known form are found by pattern. They are also the
seeds of a search for identifiers of unknown form: the word before a seed is a lexical
pattern, and a pattern is trusted as far as the tokens that follow it are known. Patterns
and tokens form a graph, on which Spark passes scores to and fro until none changes. Tokens
that only trusted patterns explain are reported with the pattern's kind. The graph has all
tokens after a pattern, so ordinary words count against it.

All steps are column functions and SQL aggregates, so they run inside the JVM.

Defined results: a null text counts as empty and has no spans; repeated rows get equal
spans; tokens that overlap a known form are never reported again. Long texts are searched
whole, in stretches of 64 words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import stored

# Matches start where the run of characters does, or right after the previous match; so a
# long run is read once. Possessive quantifiers keep long matches off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain to be searched at all.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Texts are cut into stretches of so many words, so that positions are counted within a few words.
STRETCH = r"(?:\S++\s*+){1,64}+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# Different known tokens that a lexical pattern needs, and the share that must be known.
MIN_SEEDS = 5
MIN_TRUST = 0.8
# Trust is counted in steps of one in so many, so that the scores settle.
TRUST_STEPS = 1000
# Matches whose positions are added up at a time.
RUN = 256
# One text in so many is read first, to rule out words that unknown tokens follow too often.
SAMPLED = 16


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a digit text is a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(found)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def located(df: DataFrame, name: str, pattern: str, hint: str) -> DataFrame:
    """Add ``name``: start, end, found, and the text before each match of ``pattern``.

    Positions are sums of lengths, first within runs of matches, then over the runs, so that
    a text of very many matches doesn't copy a growing list for each.
    """
    matches, between, runs, sizes = (f"_{part}_{name}" for part in ("matches", "between", "runs", "sizes"))
    none = F.array().cast("array<string>")
    searched = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    df = df.withColumn(matches, F.when(F.contains("text", F.lit(hint)), searched).otherwise(none) if hint else searched)
    df = df.withColumn(between, F.when(F.size(matches) > 0, F.split("text", pattern, -1)).otherwise(none))
    # ``v`` holds what the inner functions use, else it would be computed anew for each run.
    df = df.withColumn(runs, F.expr(f"""CASE WHEN size({matches}) = 0 THEN CAST(array() AS array<array<struct<m: string, b: string>>>)
        ELSE transform(array(struct({matches} AS m, slice({between}, 1, size({matches})) AS b)), v ->
            transform(sequence(0, (size(v.m) - 1) div {RUN}), n -> zip_with(
                slice(v.m, int(n * {RUN} + 1), {RUN}), slice(v.b, int(n * {RUN} + 1), {RUN}), (m, b) -> struct(m AS m, b AS b))))[0] END"""))
    # Where each run starts: the sum of the sizes of those before it.
    df = df.withColumn(sizes, F.expr(f"""aggregate({runs}, array(0), (acc, run) -> concat(acc, array(
        element_at(acc, -1) + aggregate(run, 0, (n, x) -> n + length(x.b) + length(x.m)))))"""))
    return df.withColumn(name, F.expr(f"""transform(array(struct({runs} AS runs, {sizes} AS sizes)), v ->
        flatten(transform(v.runs, (run, n) -> aggregate(run,
            struct(v.sizes[n] AS at, CAST(array() AS array<struct<start: int, `end`: int, found: string, before: string>>) AS out),
            (acc, x) -> struct(acc.at + length(x.b) + length(x.m) AS at, concat(acc.out, array(struct(
                acc.at + length(x.b) AS start, acc.at + length(x.b) + length(x.m) AS `end`, x.m AS found, x.b AS before))) AS out),
            acc -> acc.out))))[0]""")).drop(matches, between, runs, sizes)


def known_forms(docs: DataFrame) -> DataFrame:
    """``docs`` with a column of spans (start, end) for each kind of known form."""
    for kind, pattern in PATTERNS.items():
        docs = located(docs, kind, pattern, HINTS[kind])
        docs = docs.withColumn(kind, F.transform(
            F.filter(kind, lambda x: _valid(kind, x["found"])),
            lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))))
    return docs


def _kind_of(place: Column) -> Column:
    """The known form that overlaps a place with a start and an end, or null."""
    # A one-element list holds the place, else it would be computed anew for each span.
    return F.get(F.transform(F.array(place), lambda p: F.coalesce(*(
        F.when(F.exists(kind, lambda x: (x["start"] < p["end"]) & (x["end"] > p["start"])), F.lit(kind))
        for kind in PATTERNS))), 0)


def _stretches(texts: DataFrame) -> DataFrame:
    """A row per stretch of each text: ``s`` has its start, end, text, and the word before it."""
    rows = located(texts, "stretches", STRETCH, "")
    return rows.withColumn("s", F.explode(F.transform("stretches", lambda x, i: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("found"),
        F.regexp_extract(F.get("stretches", i - 1)["found"], r"(?<!\S)(\S++)\s*+$", 1).alias("last"))))).drop("stretches", "text")


def _words(stretches: DataFrame) -> DataFrame:
    """A row per word: its number in the stretch, ``token``, and the word before it as ``pattern``."""
    words = F.split(F.regexp_replace(F.lower("s.found"), r"\s++$", ""), r"\s+")
    rows = stretches.withColumn("_words", F.concat(F.array(F.coalesce(F.lower("s.last"), F.lit(""))), words))
    return rows.select(*stretches.columns, F.inline(F.transform(
        F.slice("_words", 2, F.size("_words")), lambda word, i: F.struct(
            i.alias("at"), word.alias("token"), F.get("_words", i).alias("pattern")))))


def _place(words: DataFrame) -> DataFrame:
    """``words`` with the start and end of each in its text, as ``place``."""
    before = F.array_join(F.slice(F.regexp_extract_all("s.found", F.lit(r"\S++\s*+"), F.lit(0)), F.lit(1), F.col("at")), "")
    word = F.regexp_extract(F.substring(F.col("s.found"), F.length(before) + 1, F.length("s.found")), r"^\S++", 0)
    start = F.col("s.start") + F.length(before)
    return words.withColumn("place", F.struct(start.alias("start"), (start + F.length(word)).alias("end")))


def _pairs(texts: DataFrame) -> DataFrame:
    """A row (pattern, token) for each word of the texts that follows another."""
    words = texts.select(F.split(F.lower("text"), r"\s+").alias("words"))
    return words.select(F.inline(F.transform("words", lambda word, i: F.struct(
        F.coalesce(F.get("words", i - 1), F.lit("")).alias("pattern"), word.alias("token"))))).filter("pattern <> '' AND token <> ''")


def pattern_graph(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pattern, token) of all different tokens after each word that may become trusted.

    These words precede enough ``seeds``, or tokens that trusted patterns explain. Most
    others, like "the", are ruled out early: already in a sample of the texts, more
    unknown tokens follow them than a trusted pattern may have in all.
    """
    pairs = _pairs(texts)
    # Counted before any join: a frequent word is one row here, not one for each time it occurs.
    seen = stored(_pairs(texts.filter(F.pmod("digest", F.lit(SAMPLED)) == 0)).groupBy("pattern")
                  .agg(F.countDistinct("token").alias("seen")), "sampled-words")

    def promising(known: DataFrame) -> DataFrame:
        counts = known.groupBy("pattern").agg(F.countDistinct("token").alias("known")).filter(F.col("known") >= MIN_SEEDS)
        return counts.join(seen, "pattern", "left").filter(
            F.col("known") >= MIN_TRUST * F.coalesce("seen", F.lit(0))).select("pattern")

    patterns = stored(promising(seeds), "patterns")
    edges = stored(pairs.join(patterns, "pattern").distinct(), "pattern-edges")
    while True:
        explained = stored(edges.join(trusted_patterns(edges, seeds), "pattern").select("token").distinct()
                           .join(seeds.select("token"), "token", "left_anti"), "explained-tokens")
        if explained.isEmpty():
            return edges
        known = pairs.join(explained, "token").select("pattern", "token").distinct().union(seeds.select("pattern", "token"))
        more = stored(promising(known).join(patterns, "pattern", "left_anti"), "patterns")
        if more.isEmpty():
            return edges
        patterns, edges = patterns.union(more), edges.union(stored(pairs.join(more, "pattern").distinct(), "pattern-edges"))


def trusted_patterns(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pattern, kind) of the lexical patterns whose tokens are known or explained.

    ``edges`` has a row (pattern, token) for each different token after a pattern, and
    ``seeds`` the kind of each token of known form. A known token counts fully, one that a
    trusted pattern explains as much as the pattern is trusted. Trust can only grow from
    round to round, and ends when it does nowhere.
    """
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("tokens"))
    known = scores = seeds.select("token", "kind", F.lit(1.0).alias("score")).distinct()
    before = None
    while True:
        trusted = stored(edges.join(scores, "token").groupBy("pattern", "kind")
                         .agg(F.sum("score").alias("known"), F.count("*").alias("seeds")).join(sizes, "pattern")
                         .withColumn("trust", F.floor(F.col("known") / F.col("tokens") * TRUST_STEPS + 1e-6) / TRUST_STEPS)
                         .filter((F.col("seeds") >= MIN_SEEDS) & (F.col("trust") >= MIN_TRUST))
                         .select("pattern", "kind", "trust"), "trusted-patterns")
        state = trusted.agg(F.count("*"), F.round(F.sum("trust") * TRUST_STEPS).cast("long")).first()
        if state == before:
            return trusted.groupBy("pattern").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
        before = state
        explained = edges.join(trusted, "pattern").groupBy("token", "kind").agg(F.max("trust").alias("score"))
        scores = known.union(explained).groupBy("token", "kind").agg(F.max("score").alias("score"))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the text, the spans of each known form, and ``all_spans``.

    ``all_spans`` lists kind, start and end of known and discovered identifiers, by kind in
    the order of ``PATTERNS``, then by start. Positions count characters; the end is exclusive.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    forms = known_forms(texts)
    known = F.greatest(*(F.size(kind) for kind in PATTERNS)) > 0
    found = stored(forms.withColumn("text", F.when(known, F.col("text"))), "personal-data")
    near = _stretches(found.filter("text is not null"))
    # Each word is compared with the spans in its own stretch only.
    near = near.withColumns({kind: F.filter(kind, lambda x: (x["start"] < F.col("s.end")) & (x["end"] > F.col("s.start")))
                             for kind in PATTERNS}).filter(F.greatest(*(F.size(kind) for kind in PATTERNS)) > 0)
    seeds = stored(_place(_words(near)).select("pattern", "token", _kind_of(F.col("place")).alias("kind"))
                   .filter("kind is not null AND pattern <> ''").distinct(), "personal-data-seeds")
    trusted = stored(trusted_patterns(pattern_graph(texts, seeds), seeds), "trusted-patterns")
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    added = (_place(_words(_stretches(texts)).join(trusted, "pattern")).groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
             .agg(F.collect_set(F.struct(order.alias("rank"), "place.start", "place.end", "kind")).alias("discovered")))
    spans = [F.transform(kind, lambda x: F.struct(
        F.lit(i + 1).alias("rank"), x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")))
        for i, kind in enumerate(PATTERNS)]
    on = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    discovered = F.filter(F.coalesce("discovered", F.array().cast(added.schema["discovered"].dataType)),
                          lambda x: _kind_of(x).isNull())
    everything = F.concat(*spans, discovered)
    return found.join(added, on, "left").select(
        "doc_id", "digest", *PATTERNS, F.array_sort(everything).alias("all_spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans as text."""
    base = F.concat(*(F.transform(kind, lambda x: F.struct(
        F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))) for kind in PATTERNS))
    return personal_data(docs).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("all_spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in the text replaced by its kind, like ``[EMAIL]``."""
    spans = personal_data(docs).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.array_sort(F.transform(
            "all_spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
        .alias("_spans")).filter(F.size("_spans") > 0).distinct()
    on = docs.doc_id.eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    replaced = F.expr("""aggregate(_spans, struct(0 AS at, '' AS out), (acc, x) -> CASE WHEN x.start < acc.at
        THEN struct(greatest(acc.at, x.end) AS at, acc.out AS out)
        ELSE struct(x.end AS at, concat(acc.out, substring(text, acc.at + 1, x.start - acc.at), '[', upper(x.kind), ']') AS out)
        END, acc -> concat(acc.out, substring(text, acc.at + 1)))""")
    joined = docs.join(spans, on, "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(replaced)).select(docs.columns)
