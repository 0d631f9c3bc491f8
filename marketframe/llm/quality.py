"""Document quality from weak rules: each rule votes or abstains, and the corpus tells how far to trust it.

The rules' accuracies are latent. Expectation-maximisation estimates them from
how often the rules agree over all documents, and a document is kept by its
posterior probability of being good, not by passing every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm import textarrays as ta
from marketframe.llm.staging import narrow, staged

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_digits", "n_lines", "n_distinct", "n_stops", "n_stutter"]

#: Each rule reads one measure of a document: it votes against documents beyond the first bound, for those within the
#: second, and abstains between. A bound with a minus sign reverses the comparison.
RULES: dict[str, tuple[str, float, float]] = {
    "length": ("-n_words", -10, -20),
    "symbols": ("n_symbols / n_words", 0.1, 0.01),
    "symbol_share": ("n_symbols / word_chars", 0.03, 0.003),
    "stutter": ("n_stutter / n_words", 0.1, 0.02),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3, 0.02),
    "repeated_words": ("n_repeat_words / n_words", 0.2, 0.02),
    "letters": ("-n_letters / word_chars", -0.6, -0.8),
    "digits": ("n_digits / word_chars", 0.3, 0.2),
    "long_words": ("word_chars / n_words", 12, 8),
    "short_words": ("-word_chars / n_words", -2.5, -3.5),
    "variety": ("-n_distinct / sqrt(n_words)", -2, -3),
    "sentences": ("-n_stops / n_words", -0.005, -0.03),
}


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars)] = 1
    return table


_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)], np.int64)
_SYMBOL = _table(SYMBOLS.encode())
_DIGIT = _table(b"0123456789")
_LETTER = _table(bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]))
_STOP = _table(b".!?")
_NEWLINE = np.arange(256) == 10


def _repeats(doc: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Whether each entry's hash occurs again in its text, as the sorted positions of all such entries."""
    keys = ta.mix(h ^ ta.mix(doc.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return np.concatenate((same, [False])) | np.concatenate(([False], same)), order, same


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text; see :func:`text_counts`."""
    data, offsets = ta.buffers(texts)
    n = len(texts)
    w = ta.words(data, offsets)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    start, end = ta.runs(data, offsets, _NEWLINE)
    solid = np.concatenate(([0], np.cumsum(~ta.SPACE[data])))
    filled = solid[end] > solid[start]
    start, end = start[filled], end[filled]
    line_doc = np.searchsorted(offsets, start, "right") - 1
    _, order, same = _repeats(line_doc, ta.hash_runs(data, start, end)) if len(start) else (None, np.zeros(0, int), np.zeros(0, bool))
    dup_lines = np.bincount(line_doc[order[1:][same]], minlength=n)

    h, first = ta.windows(w, 5)
    covered = np.zeros(len(w.hash) + 1, np.int64)
    if len(h):
        again, order, _ = _repeats(w.doc[first], h)
        at = first[order[again]]
        covered += np.bincount(at, minlength=len(covered)) - np.bincount(at + 5, minlength=len(covered))
    repeated = np.bincount(w.doc[np.cumsum(covered)[:-1] > 0], minlength=n)
    distinct = w.per_doc.copy()
    if len(w.hash):
        _, order, same = _repeats(w.doc, w.hash)
        distinct -= np.bincount(w.doc[order[1:][same]], minlength=n)
    return {
        "n_words": w.per_doc, "word_chars": total(np.where(ta.SPACE[data], 0, _STARTS[data])), "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": dup_lines, "n_repeat_words": repeated, "n_letters": total(_LETTER[data]), "n_digits": total(_DIGIT[data]),
        "n_lines": np.bincount(line_doc, minlength=n), "n_distinct": distinct, "n_stops": total(_STOP[data]),
        "n_stutter": np.bincount(w.doc[1:][(w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])], minlength=n),
    }


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of its whole text; null counts as empty.

    Words are runs outside ASCII white space and ``word_chars`` their code points.
    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words inside 5-word windows found twice or more in
    the text, the first included.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text", 1 << 22):
                found = counts(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *[pa.array(found[c].astype(np.int64)) for c in COUNTS]], ["doc_id", *COUNTS])

    return narrow(docs, "doc_id", "text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def votes(rules: dict[str, tuple[str, float, float]] = RULES) -> Column:
    """Array of the rules' votes: -1 against, 1 for, 0 abstains (also where a measure is undefined)."""
    def vote(measure: str, bad: float, good: float) -> Column:
        value = F.expr(f"try_divide({measure.replace(' / ', ', ')})" if " / " in measure else measure)
        return F.when(value > bad, -1).when(value <= good, 1).otherwise(0).cast("int")

    return F.array(*[vote(*rule) for rule in rules.values()])


def fit(patterns: np.ndarray, weights: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability that documents with each vote pattern are good.

    Rules are taken as independent given the quality. For either class, each
    rule has its own rates of voting against, abstaining and voting for. A prior
    worth a hundredth of the documents says that rules rarely reject good documents
    and often miss bad ones, which keeps the two classes in their places. At the start, documents that
    two or more rules reject are taken for bad.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    prior = np.array([[0.01, 0.14, 0.85], [0.45, 0.2, 0.35]])
    strength = 10 + 0.01 * weights.sum()
    good = np.where((patterns < 0).sum(axis=1) > 1, 0.05, 0.95)
    for _ in range(rounds):
        rates = []
        for c, member in enumerate((good, 1 - good)):
            seen = np.einsum("p,prv->rv", weights * member, cast) + strength * prior[c]
            rates.append(seen / seen.sum(axis=1, keepdims=True))
        share = (weights @ good + 0.9 * strength) / (weights.sum() + strength)
        log = np.einsum("prv,crv->pc", cast, np.log(rates))
        new = 1 / (1 + np.exp(-np.clip(log[:, 0] - log[:, 1] + np.log(share / (1 - share)), -500, 500)))
        done = np.abs(new - good).max(initial=0) < 1e-9
        good = new
        if done:
            break
    return good


def quality(docs: DataFrame, least: float = 0.5, rules: dict[str, tuple[str, float, float]] = RULES) -> DataFrame:
    """Per document its counts, ``base_failed``, the ``posterior`` of being good, and ``kept``.

    ``base_failed`` holds with fewer than 10 words or over a fifth of them
    repeated. Others are kept at a posterior of ``least`` or more. What goes to
    Spark's driver is one row per distinct vote pattern (3 to the power of the
    number of rules at most). Null and empty texts fail; repeated rows are
    judged each; an empty table gives no rows.
    """
    counted = staged(text_counts(docs).withColumn("votes", votes(rules)), "quality")
    seen = counted.groupBy("votes").count().orderBy("votes").collect()
    spark = docs.sparkSession
    posteriors = fit(np.array([r.votes for r in seen], float).reshape(len(seen), len(rules)), np.array([r["count"] for r in seen], float))
    judged = spark.createDataFrame([(r.votes, float(p)) for r, p in zip(seen, posteriors, strict=True)], "votes array<int>, posterior double")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (counted.join(judged, "votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= least)))
