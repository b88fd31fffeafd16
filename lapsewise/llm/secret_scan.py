"""Secrets in texts: known formats, and strings that look random to a pair of Markov models.

Formats are found by pattern. Other long tokens are judged by two models of neighbouring
characters, one trained on the secrets that the formats found, one on ordinary identifiers; a
token is reported when its log-likelihood ratio favours the random model clearly enough.

Everything is a DataFrame expression. The models are one table of 66 x 66 numbers.

Defined results: a null text is an empty one and has no secrets; positions count characters, end
exclusive; texts are searched whole. Rows are judged one by one, so repeated rows and extra
columns change nothing. Without secrets of a known format to learn from, no token is added.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.storage import documents_of, stored

# Known formats: name, pattern, group that must be long enough, and its least length. Runs of
# hexadecimal digits and key ids can state their length in the pattern without changing a match.
FORMATS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
ALPHABET = string.ascii_letters + string.digits + "+/_-"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{5,}"
LEAST_EVIDENCE = 8.0  # natural log of the odds a token must reach
IDENTIFIER_TEXTS = 5_000  # upper bound of texts whose identifiers are learnt

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array combined (added, or the greatest taken) with all before it; none is below 0.

    Every pass takes in the result that lies twice as far back, so n numbers take log2(n) passes.
    """
    def add(sums: Column, k: Column) -> Column:
        back = F.pow(F.lit(2), k).cast("int")
        earlier = F.concat(F.array_repeat(F.lit(0), back), F.slice(sums, 1, F.greatest(F.size(sums) - back, F.lit(0))))
        return F.zip_with(sums, earlier, combine).cast("array<int>")

    passes = F.greatest(F.ceil(F.log2(F.size(numbers))).cast("int") - 1, F.lit(0))
    return F.aggregate(F.sequence(F.lit(0), passes), numbers.cast("array<int>"), add)


def find_all(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches from the left as spans; positions add up from the text between the matches."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = lambda texts: F.transform(texts, F.length)
    found = F.struct(sizes(F.split(text, pattern, -1)).alias("gaps"), sizes(matches).alias("sizes"), values.alias("values"))

    def spans(f: Column) -> Column:
        ends = running(F.zip_with(f["gaps"], f["sizes"], lambda gap, size: gap + F.coalesce(size, F.lit(0))), lambda a, b: a + b)
        parts = F.arrays_zip(ends.alias("end"), f["sizes"].alias("size"), f["values"].alias("value"))
        return F.transform(F.filter(parts, lambda p: F.length(p["value"]) >= least), lambda p: F.struct(
            (p["end"] - p["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            p["end"].alias("end"), p["value"].alias("value"))).cast(SPAN)

    # An array of one element names the matches, so that they are searched for once.
    return F.when(text.rlike(pattern), F.transform(F.array(found), spans)[0]).otherwise(F.array().cast(SPAN))


def spans_apart(tokens: Column, known: Column) -> Column:
    """The spans of ``tokens`` that overlap none of ``known``.

    With all spans sorted, only the furthest end before a token and the nearest start after it matter.
    """
    farthest = F.lit(2**31 - 1)
    larger = lambda a, b: F.greatest(a, b)
    mark = lambda is_token: lambda s: F.struct(s["start"].alias("start"), F.lit(is_token).alias("token"), s.alias("span"))
    marks = F.array_sort(F.concat(F.transform(known, mark(False)), F.transform(tokens, mark(True))))

    def free(m: Column) -> Column:
        ends = F.transform(m, lambda x: F.when(x["token"], 0).otherwise(x["span"]["end"]))
        starts = F.transform(F.reverse(m), lambda x: F.when(x["token"], 0).otherwise(farthest - x["start"]))
        parts = F.arrays_zip(m.alias("mark"), running(ends, larger).alias("before"),
                             F.reverse(running(starts, larger)).alias("after"))
        return F.transform(F.filter(parts, lambda p: p["mark"]["token"] & (p["before"] <= p["mark"]["start"]) & (
            farthest - p["after"] >= p["mark"]["span"]["end"])), lambda p: p["mark"]["span"])

    return F.when((F.size(tokens) > 0) & (F.size(known) > 0), F.transform(F.array(marks), free)[0]).otherwise(tokens)


def _transitions(tokens: DataFrame) -> dict[str, int]:
    """Counts of neighbouring characters in the column ``value``; at most one row per pair."""
    letters = F.split("value", "")
    pairs = F.zip_with(letters, F.slice(letters, 2, F.greatest(F.length("value") - 1, F.lit(0))),
                       lambda a, b: F.concat(a, b))
    rows = tokens.select(F.explode(pairs).alias("pair")).where(
        F.col("pair").rlike(r"^[A-Za-z0-9+/_-]{2}\z")).groupBy("pair").count().collect()
    return {r["pair"]: r["count"] for r in rows}


def likelihood_ratios(random: dict[str, int], ordinary: dict[str, int]) -> list[float]:
    """log P(b | a, random) - log P(b | a, ordinary) for all a and b, in the alphabet's order."""
    if not random or not ordinary:
        return [0.0] * len(ALPHABET) ** 2

    def logs(counts: dict[str, int]) -> list[float]:
        out = []
        for a in ALPHABET:
            row = [counts.get(a + b, 0) + 0.5 for b in ALPHABET]
            out += [math.log(n / sum(row)) for n in row]
        return out

    return [a - b for a, b in zip(logs(random), logs(ordinary))]


def evidence(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, over all its neighbouring characters."""
    letters = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    table = F.lit(ratios)
    pairs = F.zip_with(letters, F.slice(letters, 2, F.greatest(F.length(value) - 1, F.lit(0))),
                       lambda a, b: F.coalesce(F.get(table, a * len(ALPHABET) + b), F.lit(0.0)))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 least_evidence: float = LEAST_EVIDENCE) -> DataFrame:
    """One row per document: doc_id, known (spans of known formats) and added (random-looking tokens)."""
    text = F.coalesce("text", F.lit(""))
    rows = documents_of(docs, id_column, text_column)
    found = stored(rows.select(
        "doc_id", F.concat(*[find_all(text, kind, rank, *how) for rank, (kind, *how) in enumerate(FORMATS)]).alias("known"),
        find_all(text, "random", len(FORMATS), CANDIDATE, 0, 1).alias("tokens")), "secrets")
    ordinary = text  # without the tokens that are still to be judged
    for pattern in [*(f[1] for f in FORMATS), CANDIDATE]:
        ordinary = F.regexp_replace(ordinary, pattern, " ")
    share = min(1.0, IDENTIFIER_TEXTS / max(1, found.count()))
    words = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).select(
        F.explode(F.regexp_extract_all(ordinary, F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    ratios = likelihood_ratios(_transitions(found.select(F.explode("known.value").alias("value"))), _transitions(words))
    judged = F.transform(spans_apart(F.col("tokens"), F.col("known")), lambda t: F.struct(
        t.alias("token"), evidence(t["value"], ratios).alias("evidence")))
    return found.select("doc_id", "known", F.transform(F.filter(
        judged, lambda j: j["evidence"] >= least_evidence), lambda j: j["token"]).alias("added"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end by start, then kind, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
