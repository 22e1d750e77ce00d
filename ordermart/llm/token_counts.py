"""Count a unigram tokenizer's tokens without building them.

An Aho-Corasick automaton lists all vocabulary pieces that end at each
character. A dynamic program keeps, per position, only the best score and the
number of pieces that reach it. Of equally good ways the one whose last piece
starts first wins, and a character without a piece of its own costs the
lowest score minus 10, as unigram tokenizers do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table

SPACE = "▁"
UNKNOWN_COST = 10.0
# Words remembered per Python process, and the longest word that is remembered.
REMEMBERED, LONGEST = 300_000, 64


class PieceCounter(dict):
    """Number of tokens of each word (given with ``SPACE`` for blanks), worked out when first asked for.

    Characters without a piece count as one token per UTF-8 byte if the
    vocabulary has byte pieces, else as one token per run.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        known = {p for p, _ in pieces}
        self.by_byte = all(f"<0x{b:02X}>" in known for b in range(256))
        self.unknown = min(s for _, s in pieces) - UNKNOWN_COST
        # Words can be counted one by one unless a piece reaches across a blank.
        self.apart = SPACE in known and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in known)

    def __missing__(self, word: str) -> int:
        count = self.measure(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def measure(self, text: str) -> int:
        n = len(text)
        ends: list[list] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(text):  # longest, so earliest start, first
            ends[end].append(match)
        score, count, unknown_last = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end, matches in enumerate(ends):
            best, start, alone = None, 0, False
            for length, piece in matches:
                reached = score[end + 1 - length] + piece
                if best is None or reached > best:
                    best, start = reached, end + 1 - length
                alone = alone or length == 1
            unknown = not alone and (best is None or score[end] + self.unknown > best)
            if unknown:
                best, start = score[end] + self.unknown, end
            score[end + 1], unknown_last[end + 1] = best, unknown
            if not unknown:
                count[end + 1] = count[start] + 1
            elif self.by_byte:
                count[end + 1] = count[start] + len(text[end].encode())
            else:
                count[end + 1] = count[start] + (not unknown_last[start])
        return count[n]

    def count(self, text: str | None) -> int:
        """Tokens of a text with a blank put in front; 0 for null and empty texts."""
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        if not self.apart:
            return self.measure(marked)
        if SPACE * 2 in marked:
            return sum(map(self.__getitem__, re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked)))
        return sum(map(self.__getitem__, [SPACE + w for w in marked[1:].split(SPACE)]))


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def count_tokens(docs: DataFrame, text: Column, pieces: list[tuple[str, float]], name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` (0 for null); a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(None if t is None or t != t else t) for t in texts], dtype="int64")

    return docs.withColumn(name, tokens(text))


def document_tokens(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document under the unigram reading of a piece vocabulary: ``doc_id``, ``n_tokens``.

    ``model`` is a sentencepiece model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, source_dir, "documents").select("doc_id", "text"), F.col("text"), read_pieces(path)).drop("text")
