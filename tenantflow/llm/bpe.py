"""Byte-pair encoding of lower-cased words by dynamic programming, and decoding.

For every prefix of a word exactly one token can come last in the prefix's own
encoding. An automaton over the vocabulary lists the tokens that end at a
position; the one that may follow the last token of what lies before it is
stored, and the way back over these tokens is the encoding. No merges are run.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenantflow.llm.tables import table

#: Stands for the end of a word inside token strings.
END = "\U0010FFFF"
#: Encoded words, and tested pairs of tokens, that a worker remembers.
KNOWN_WORDS = 400_000
#: Rows that a task gives back at once.
ROWS = 500


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from code point 256.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts with a vocabulary file whose tokens mark the end of a word."""

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        inner = lambda t: t.removesuffix(suffix) + END if t.endswith(suffix) and t != suffix else t
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            self.merged[pair] = rank
            self.parts[ids[left + right]] = (*pair, rank)
        self.tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            self.tokens.add_word(inner(token), (i, len(inner(token))))
        self.tokens.make_automaton()
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") \
            if self.special else None
        self.pieces = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.characters = byte_characters()
        self.fit: dict[int, bool] = {}
        self.spelled: dict[str, list[int]] = {}
        self.known: dict[str, bytes] = {}

    def follows(self, a: int, b: int) -> bool:
        """Whether merging the characters of both tokens would leave just these two.

        It would not if a piece at the right edge of ``a`` and one at the left
        edge of ``b`` merge before either becomes part of a larger piece. Equal
        merges happen from left to right.
        """
        left_edge = self.edge(b, 0)
        for x, x_until in self.edge(a, 1):
            for y, y_until in left_edge:
                rank = self.merged.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Pieces at one edge of a token, each with the rank of the merge that ends it."""
        found = [(token, float("inf"))]
        while token in self.parts:
            *halves, rank = self.parts[token]
            token = halves[side]
            found.append((token, rank))
        return found

    def word(self, piece: str) -> list[int]:
        text = "".join([self.characters[b] for b in piece.encode()]) + END
        fit = self.fit
        last, before = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (token, length) in self.tokens.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                if last[start] < 0:
                    continue
                pair = last[start] << 32 | token
                good = fit.get(pair)
                if good is None:
                    good = fit[pair] = self.follows(last[start], token)
                if not good:
                    continue
            last[end], before[end] = token, start
        at, ids = len(text), []
        while at:
            ids.append(last[at])
            at = before[at]
        if len(fit) > KNOWN_WORDS:
            fit.clear()
        return ids[::-1]

    def ordinary(self, text: str) -> bytes:
        """Ids of a text without special tokens, whole in itself."""
        # Each letter is lowered on its own, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        ids = []
        for piece in self.pieces.findall(text):
            own = self.spelled.get(piece)
            if own is None:
                own = self.word(piece)
                if len(piece) <= 64:
                    if len(self.spelled) >= KNOWN_WORDS:
                        self.spelled.clear()
                    self.spelled[piece] = own
            ids += own
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        found, known = [], self.known
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
                continue
            # No token and no composed letter reaches over white space.
            for run in part.replace("\n", " ").split(" "):
                ids = known.get(run)
                if ids is None:
                    ids = self.ordinary(run)
                    if len(run) <= 64:
                        if len(known) >= KNOWN_WORDS:
                            known.clear()
                        known[run] = ids
                found.append(ids)
        return b"".join(found)


def read_definition(path: str | None = None) -> dict:
    """The vocabulary file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return json.load(f)


def encode_documents(docs: DataFrame, definition: dict) -> DataFrame:
    """Token ids of every text: ``doc_id, n_tokens, ids``, ids being unsigned 32-bit little-endian.

    Null and empty texts and those of white space alone have no tokens. Texts
    are encoded whole, and repeated rows each in their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps what was broadcast from task to task, and with it the words it knows.
        encoder = shared.value.get("encoder") or shared.value.setdefault("encoder", WordEncoder(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.record_batch({"doc_id": part.column(0), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                                       "ids": pa.array(ids, pa.binary())})

    of_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {of_id}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, definition: dict) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the tokens as the vocabulary spells them, parted by spaces."""
    names = {i: t for t, i in definition["model"]["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast([names.get(i, "") for i in range(max(names) + 1)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = shared.value.__getitem__
        at_ids = None
        for batch in batches:
            at_ids = batch.schema.get_field_index("ids")
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [" ".join(map(name, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in part.column(at_ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    kept = encoded.select([c for c in encoded.columns if c != "decoded"])
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("decoded", StringType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with a digest of either result."""
    definition = read_definition()
    both = decode_documents(encode_documents(table(spark, folder, "documents"), definition), definition)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
