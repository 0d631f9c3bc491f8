"""Sanitisation of personal data and of the terms that give it away.

Patterns find personal values. Names and other capitalised terms near a value can
reveal it as well: over the whole corpus, the share of a term's documents in which
it stands next to one certain value tells how few bits of doubt the term leaves
about that value. Most values occur once or twice, so every document counts. Terms that leave little doubt are generalised, and those that
leave almost none are removed, wherever they occur. Everything is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.staging import narrow, staged, unused

_LOCAL = "A-Za-z0-9._%+-"
#: Pattern of each kind and an SQL test that a match ``m`` must pass. Possessive repeats keep Java's matcher from
#: recursing on long runs; none of them changes what matches. An address starts where its run of characters does.
KINDS: dict[str, tuple[str, str]] = {
    "email": (rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"[0-9]++(?:\.[0-9]++){3}", r"m rlike '^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$'"),
    "card": (r"[0-9](?:[ -]?[0-9])++", "length(translate(m, ' -', '')) between 16 and 19 and luhn_check(if(length(m) < 40, translate(m, ' -', ''), '1'))"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "length(regexp_replace(m, '[^0-9]', '')) between 8 and 15"),
}
#: Cheap signs that a text can hold a kind at all.
_SIGN = {"email": "contains(text, '@')", "ip": r"text rlike '[0-9]\\.[0-9]'", "card": "text rlike '[0-9][0-9 -]{14}'", "phone": "contains(text, '+')"}
TERM = r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]{2,}+"
NEAR = 80
#: Documents without the value that each term is taken to have besides those seen, so that one document proves less than many.
UNSEEN = 0.25
_SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def _located(rows: DataFrame, pattern: Column, kind: Column, test: Column) -> Column:
    """Array of matches with the characters between each and the one before, and the text around it."""
    matches, gaps = F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", pattern, -1)
    return F.when(test, F.transform(matches, lambda m, i: F.struct(
        kind.alias("kind"), i.alias("no"), m.alias("m"), F.length(F.get(gaps, i)).cast("long").alias("gap"),
        F.concat_ws("\n", F.substring(F.get(gaps, i), -NEAR, NEAR), F.substring(F.get(gaps, i + 1), 1, NEAR)).alias("around")))).otherwise(F.array())


def _placed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``start`` and ``end`` in code points from the gaps and lengths of the matches before."""
    window = f"over (partition by {', '.join(keys)}, kind order by no)"
    return (rows.withColumn("end", F.expr(f"sum(gap + length(m)) {window}")).withColumn("start", F.expr("end - length(m)")))


def base_matches(docs: DataFrame) -> DataFrame:
    """``row, doc_id, digest, kind, start, end, value, around``: every valid personal value; a row of nulls for texts without one."""
    texts = narrow(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    found = F.concat(*[_located(texts, F.lit(pattern), F.lit(i), F.expr(_SIGN[kind])) for i, (kind, (pattern, _)) in enumerate(KINDS.items())])
    rows = (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"), found.alias("found"))
            .select("row", "doc_id", "digest", F.explode_outer("found").alias("x")).select("row", "doc_id", "digest", "x.*"))
    valid = "case kind " + " ".join(f"when {i} then {test}" for i, (_, test) in enumerate(KINDS.values())) + " end"
    return (_placed(rows, ["row"]).withColumn("valid", F.expr(valid))
            .select("row", "doc_id", "digest", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("kind", "start", "end", "around")], F.when(F.col("valid"), F.lower("m")).alias("value")))


def revealing_terms(docs: DataFrame, matches: DataFrame, least_docs: int, generalise: float, remove: float) -> DataFrame:
    """``term, action``: terms whose documents mostly hold one certain value close by.

    A term leaves ``-log2(share)`` bits of doubt about a value, where share is the
    part of the term's documents, with :data:`UNSEEN` more, that have it within
    reach of the value. Documents with the same text count once. Pairs in fewer than ``least_docs`` documents are no evidence.
    """
    held = matches.where("value is not null")
    near = (held.select("digest", "value", F.explode(F.regexp_extract_all("around", F.lit(TERM), F.lit(0))).alias("term"))
            .groupBy("value", "term").agg(F.countDistinct("digest").alias("both")).where(f"both >= {least_docs}")
            .groupBy("term").agg(F.max("both").alias("both")))
    everywhere = _terms(docs).select("term", "digest").distinct().groupBy("term").agg(F.count("*").alias("n"))
    bits = F.log2((F.col("n") + UNSEEN) / F.col("both"))
    return (near.join(everywhere, "term").where(bits <= generalise)
            .select("term", F.when(bits <= remove, "removed").otherwise("term").alias("action")))


def _terms(docs: DataFrame) -> DataFrame:
    """Each document's distinct terms."""
    return narrow(docs, "doc_id", "text").select("doc_id", F.xxhash64("text").alias("digest"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))


def find_personal_data(docs: DataFrame, least_docs: int = 1, generalise: float = 1.0, remove: float = 0.25) -> DataFrame:
    """``doc_id, digest, base, added``, one row per document: its spans of personal values and of revealing terms.

    Spans have kind, start and exclusive end in code points. ``base`` is ordered by
    kind (as in :data:`KINDS`), then start; ``added`` holds terms to generalise
    (``term``) or take out (``removed``) that touch no base span, by start.
    ``digest`` tells rows with one ``doc_id`` but different texts apart. Null texts
    are empty and have no spans.
    """
    docs = narrow(docs, "doc_id", "text")
    matches = staged(base_matches(docs), "personal")
    terms = staged(revealing_terms(docs, matches, least_docs, generalise, remove), "terms")
    marked = staged(_terms(docs).join(terms, "term").groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("term", "action"))).alias("actions")), "marked")
    texts = docs.join(marked, "doc_id").select("doc_id", F.xxhash64("text").alias("digest"), "text", "actions").dropDuplicates(["doc_id", "digest"])
    located = texts.select("doc_id", "digest", "actions", F.explode(_located(texts, F.lit(TERM), F.lit(9), F.lit(True))).alias("x")).select("doc_id", "digest", "actions", "x.*")
    added = (_placed(located, ["doc_id", "digest"]).withColumn("kind", F.col("actions")[F.col("m")]).where("kind is not null")
             .groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("more")))
    names = "element_at(array(" + ", ".join(f"'{k}'" for k in KINDS) + "), x.kind + 1)"
    base = (matches.groupBy("row", "doc_id", "digest").agg(F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("kind", "start", "end")))).alias("base"))
            .withColumn("base", F.expr(f"transform(base, x -> named_struct('kind', {names}, 'start', x.start, 'end', x.end))")))
    apart = f"cast(transform(filter(coalesce(more, array()), x -> not exists(base, b -> b.start < x.end and x.start < b.end)), x -> named_struct('kind', x.kind, 'start', x.start, 'end', x.end)) as {_SPAN})"
    return base.join(added, ["doc_id", "digest"], "left").withColumn("more", F.coalesce("more", F.expr("cast(array() as array<struct<start:bigint,end:bigint,kind:string>>)"))).select("doc_id", "digest", "base", F.expr(apart).alias("added"))


def sanitise(docs: DataFrame, least_docs: int = 1, generalise: float = 1.0, remove: float = 0.25) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, or by nothing where it is ``removed``.

    Texts without spans, null ones included, stay as they are. ``n_chars``, where
    present, follows the new text.
    """
    key, mark, spans = (unused(docs, name) for name in ("key", "mark", "spans"))
    found = (find_personal_data(docs, least_docs, generalise, remove).where("size(base) + size(added) > 0").dropDuplicates(["doc_id", "digest"])
             .select(F.col("doc_id").alias(key), F.col("digest").alias(mark), F.expr("array_sort(concat(base, added), (a, b) -> case when a.start <> b.start then cast(sign(a.start - b.start) as int) else cast(sign(a.end - b.end) as int) end)").alias(spans)))
    ends = f"coalesce(array_max(transform(slice({spans}, 1, i), y -> y.end)), 0)"
    piece = f"concat(substring(text, cast({ends} + 1 as int), cast(greatest(x.start - {ends}, 0) as int)), if(x.kind = 'removed', '', concat('[', x.kind, ']')))"
    tail = f"substring(text, cast(array_max(transform({spans}, y -> y.end)) + 1 as int))"
    joined = docs.join(found, (docs["doc_id"] == found[key]) & (F.xxhash64(docs["text"]) == found[mark]), "left")
    clean = joined.withColumn("text", F.expr(f"if({spans} is null, text, concat(array_join(transform({spans}, (x, i) -> {piece}), ''), {tail}))"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return clean.select(*[F.col(f"`{c}`") for c in docs.columns])
