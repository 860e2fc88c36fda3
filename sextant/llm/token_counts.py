"""Token counts per section of a document.

A document is encoded once as a whole, as its ids would be in training; the
tokens are then attributed to sections by their character spans.  Counting
each section's own encoding instead would miss how tokens join across borders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.encoding import ByteLevelEncoder, tokenizer_path
from sextant.llm.tables import column, map_arrow
from sextant.sources.tables import read_table

#: Which character of a token that crosses a border decides its section.
RULES = ("first", "middle", "last")


def token_anchors(ids: np.ndarray, lengths: np.ndarray, text: bytes, rule: str) -> np.ndarray:
    """The character position that stands for each token; ``lengths`` gives
    the bytes of every id."""
    end = np.cumsum(lengths[ids])
    first, last = end - lengths[ids], end - 1
    if len(text) != (chars := np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))[-1:].sum():
        first, last = chars[first] - 1, chars[last] - 1
    return {"first": first, "last": last, "middle": (first + last) // 2}[rule]


def section_token_counts(docs: DataFrame, tokenizer: str, rule: str = "first") -> DataFrame:
    """Count the tokens of every section.

    ``docs`` has doc_id, text and ``sections``, an array of (name, start, end)
    in characters, end excluded.  Sections may overlap or leave gaps.  A token
    that crosses a border belongs to the section with its first, middle or
    last character, by ``rule``; so every token of a text that is cut without
    gaps or overlaps is counted once.  A null text has no tokens; a null or
    empty list of sections gives no rows.

    Returns doc_id, section, start, end, n_tokens, document_tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def work(batches):
        encoder = ByteLevelEncoder.open(tokenizer)
        lengths = encoder.id_lengths()
        for batch in batches:
            sections = column(batch, "sections")
            n = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(sections), 0))
            flat = sections.flatten()
            begin, end = (np.asarray(pa.compute.fill_null(flat.field(f), 0)) for f in ("start", "end"))
            counts, totals = np.zeros(len(flat), dtype=np.int64), np.zeros(len(n), dtype=np.int64)
            at = 0
            for i, text in enumerate(column(batch, "text").to_pylist()):
                if text:
                    ids = np.frombuffer(encoder.ids(text), dtype="<u4")
                    own, totals[i] = slice(at, at + n[i]), len(ids)
                    anchors = token_anchors(ids, lengths, text.encode("utf-8"), rule)
                    counts[own] = np.maximum(np.searchsorted(anchors, end[own]) - np.searchsorted(anchors, begin[own]), 0)
                at += n[i]
            yield {
                "doc_id": column(batch, "doc_id").take(pa.array(np.repeat(np.arange(len(n)), n))),
                "section": flat.field("name"),
                "start": begin,
                "end": end,
                "n_tokens": counts,
                "document_tokens": np.repeat(totals, n),
            }

    return map_arrow(
        docs.select("doc_id", "text", "sections"),
        work,
        "doc_id long, section string, start long, end long, n_tokens long, document_tokens long",
    )


def heading_and_body(text: str = "text") -> F.Column:
    """Sections of a text: the first line with its line break, and the rest."""
    size = F.coalesce(F.length(text), F.lit(0)).cast("long")
    line = F.coalesce(F.instr(text, "\n"), F.lit(0)).cast("long")
    cut = F.when(line > 0, line).otherwise(size)
    section = lambda name, start, end: F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
    return F.array(section("heading", F.lit(0).cast("long"), cut), section("body", cut, size))


def heading_and_body_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in the first line and in the rest of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", heading_and_body().alias("sections"))
    return section_token_counts(docs, tokenizer_path("byte_bpe_50k.json"))
