"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut twice between tokens (a word with the white space before it) and its parts are put
in another order behind markers. The cuts are drawn as token ranks, while strings are cut by code
points. An indexable skip list leads from one to the other: its lowest lane has a link for each
token, each express lane above joins :data:`FAN` links of the lane below, and every link carries
how many tokens and how many code points it passes. Ranks are reached exactly by descending.

All draws come from a hash of the document's key, so a repeated run gives the same result.

Defined results: null and empty texts, and texts that contain a marker, stay as they are (a null
text becomes an empty one); a null key is drawn like an empty one. Rows are independent, so
repeated rows, extra columns and empty tables need no special care. Texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.storage import documents_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 16


class TokenSkipList:
    """Tokens of a text in UTF-8, reached by rank."""

    def __init__(self, text: np.ndarray):
        space = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
        starts = np.flatnonzero(space[1:] & ~space[:-1]) + 1  # white space that follows a word
        self.size = len(starts) + 1 if len(text) else 0
        first_bytes = ((text & 0xC0) != 0x80).astype(np.int64)
        links = np.add.reduceat(first_bytes, np.concatenate([[0], starts])) if self.size else first_bytes
        self.lanes = [(1, links)]  # tokens that a whole link passes, code points that each link passes
        while len(links) > FAN:
            links = np.add.reduceat(links, np.arange(0, len(links), FAN))
            self.lanes.append((self.lanes[-1][0] * FAN, links))

    def code_points_before(self, rank: int) -> int:
        """Code points in front of the token of this rank; of the whole text for the rank after the last."""
        tokens = code_points = 0
        for width, links in reversed(self.lanes):
            steps = (rank - tokens) // width
            place = tokens // width
            code_points += int(links[place:place + steps].sum())
            tokens += steps * width
        return code_points


def _cut_places(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of tokens, and the code points before the two drawn cuts, of each text."""
    found = np.zeros((3, len(texts)), dtype=np.int64)
    for row, (text, *draws) in enumerate(zip(texts, first.to_pylist(), second.to_pylist())):
        tokens = TokenSkipList(np.frombuffer(text.as_buffer(), dtype=np.uint8))
        ranks = sorted(draw % (tokens.size + 1) for draw in draws)
        found[:, row] = tokens.size, *map(tokens.code_points_before, ranks)
    return pa.StructArray.from_arrays(list(map(pa.array, found)), names=["tokens", "start", "end"])


def _draw(seed: int, number: int) -> Column:
    """A number below 2 ** 32 drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def rearrange(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
              percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_tokens, form, prefix_chars, middle_chars and output.

    About ``percent`` hundredths of the texts are rearranged, and ``suffix_first_percent`` of these
    in the form ``spm`` (suffix, prefix, middle), the others as ``psm``; the rest is ``plain``.
    """
    cut = F.arrow_udf(_cut_places, "tokens bigint, start bigint, end bigint")
    rows = documents_of(docs, id_column, text_column).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("cut", cut("text", _draw(seed, 0), _draw(seed, 1)))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (_draw(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    start, end = F.col("cut.start"), F.col("cut.end")
    rows = rows.select("doc_id", "text", F.col("cut.tokens").alias("n_tokens"), form.alias("form"),
                       start.alias("prefix_chars"), (end - start).alias("middle_chars"))
    after = F.col("prefix_chars") + F.col("middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("prefix_chars").cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (F.col("prefix_chars") + 1).cast("int"),
                                                 F.col("middle_chars").cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (after + 1).cast("int"), F.length("text")))
    cut_only = lambda name: F.when(F.col("form") != "plain", F.col(name)).alias(name)
    return rows.select(
        "doc_id", "n_tokens", "form", cut_only("prefix_chars"), cut_only("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
