"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the document has in
training.  Here the whole text is encoded once, each token's byte span follows
from its length, and spans are joined to section boundaries.  A token that
crosses a boundary counts for the section that holds most of its bytes, and
for the earliest of them when they hold the same.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.staging import add_fields, one_per_worker, prepare_workers
from crashcast.sources.tables import read_table

#: How byte-level vocabularies of this family split text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A run of white space this long is encoded by itself, as the pattern's search overflows the stack on longer ones.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

RANKS = "byte_bpe_50k.tiktoken"


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """The lines of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Encoder:
    """A byte-level vocabulary with the byte length of every token."""

    def __init__(self, lines: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        """The ids of the text.  The pattern leaves the last of several white-space characters to the word after them."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : run.start()]) + self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in UTF-8 bytes."""
        return np.cumsum(self.lengths[np.array(self.encode(text), np.int64)])


@one_per_worker
def _encoder(lines: bytes) -> Encoder:
    return Encoder(lines)


def tokens_per_section(ends: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Tokens of each section, given where tokens end and where sections start after the first.

    Both are ascending; the last token ends with the text.  Counts add up to the number of tokens.
    """
    if not len(ends):
        return np.zeros(len(boundaries) + 1, np.int64)
    token = np.searchsorted(ends, boundaries)
    start = np.where(token > 0, ends[token - 1], 0)
    before, after = boundaries - start, ends[token] - boundaries
    upto = token + (before >= after)
    same = np.flatnonzero(token[1:] == token[:-1])
    for t in np.unique(token[same]):  # a token over three or more sections
        crossed = np.flatnonzero(token == t)
        edges = np.concatenate([[start[crossed[0]]], boundaries[crossed], [ends[t]]])
        owner = np.argmax(np.diff(edges))
        upto[crossed] = t + (np.arange(len(crossed)) >= owner)
    return np.diff(np.concatenate([[0], upto, [len(ends)]]))


def count_section_tokens(docs: DataFrame, ranks: bytes, separator: str = "\n") -> DataFrame:
    """Adds ``n_tokens`` and ``section_tokens``, the token count of each section in order.

    A section runs up to and includes a one-byte ``separator``; the default
    makes every line a section.  A null text has null counts, an empty one has
    one section without tokens.  Repeated rows are counted each.  Columns of
    these names are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(ranks)  # one vocabulary file, of fixed size
    mark = ord(separator)

    @F.pandas_udf("n_tokens long, section_tokens array<int>")
    def count(column: pd.Series) -> pd.DataFrame:
        encoder, totals, sections = _encoder(shared.value), [], []
        for text in column:
            if not isinstance(text, str):
                totals.append(None)
                sections.append(None)
                continue
            ends = encoder.ends(text)
            data = np.frombuffer(text.encode("utf-8"), np.uint8)
            found = tokens_per_section(ends, np.flatnonzero(data[:-1] == mark) + 1)
            totals.append(len(ends))
            sections.append(found.astype(np.int32))
        return pd.DataFrame({"n_tokens": pd.array(totals, "Int64"), "section_tokens": sections})

    return add_fields(docs, count(F.col("text")), "n_tokens", "section_tokens")


def run_count_section_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of all stored documents."""
    docs = read_table(spark, base, "documents")
    return count_section_tokens(docs, read_ranks()).select("doc_id", "n_tokens", "section_tokens")
