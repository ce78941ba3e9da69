"""Encoding texts to token ids and back with a byte-pair vocabulary.

The words that are new in a block of texts are laid out side by side, and an index
maps each mergeable pair of neighbouring symbols to all its positions. The ranks that
occur are applied in ascending order, each at all its positions at once; only the
neighbours of a merged position enter or leave the index. A merge can only create
pairs of a higher rank, so this gives each word the same tokens as merging it alone.

The vocabulary is a ``tokenizer.json`` with a BPE model on byte symbols, an
end-of-word suffix, lower-case NFC text and a split pattern.

Defined results: a null or empty text has no tokens and decodes to the empty text;
repeated rows are encoded alike; other columns are passed through untouched.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.batches import text_blocks

# Words whose tokens a task remembers between blocks; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
# Text whose new words are merged together; the index costs less per word when it is larger.
BLOCK_BYTES = 4_000_000

# How texts are cut into words: contractions, letters, single digits, and runs of the rest.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for texts below U+0250, where the two classes are short enough to list.
_LETTERS, _DIGITS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"
_BLANKS = "\t-\r \x85\xa0"
SPLIT_LATIN = f"[{_LETTERS}]+|[{_DIGITS}]|'(?:s|t|re|ve|m|ll|d)|[^{_BLANKS}{_LETTERS}{_DIGITS}]+"


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a tokenizer definition."""

    tokens: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    suffix: str
    specials: dict[str, int]
    pattern: str

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizer.json``; raises if it needs steps this module doesn't do."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError(f"{path}: only lower-case BPE vocabularies with word ends are supported")
        tokens = model["vocab"]
        merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merges[tokens[left], tokens[right]] = (rank, tokens[left + right])
        return cls(tokens, merges, model["end_of_word_suffix"],
                   {t["content"]: t["id"] for t in spec["added_tokens"]}, split["pattern"]["Regex"])


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairIndex:
    """Symbols of many words side by side, and where each mergeable pair occurs."""

    def __init__(self, vocabulary: Vocabulary):
        symbols = byte_symbols()
        self.inner = np.array([vocabulary.tokens[s] for s in symbols])
        self.final = np.array([vocabulary.tokens[s + vocabulary.suffix] for s in symbols])
        pairs = np.array([*vocabulary.merges], dtype=np.int64)
        order = np.argsort(codes := _pair_codes(*pairs.T))
        self.codes, self.ranks = codes[order], order
        self.pairs = pairs.tolist()
        self.merged = [token for _, token in vocabulary.merges.values()]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where the pair never merges."""
        codes = _pair_codes(left, right)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at], -1)

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        raw = [word.encode("utf-8") for word in words]
        ends = np.cumsum([len(word) + 1 for word in raw], dtype=np.int64)
        joined = np.frombuffer(b"\0".join([*raw, b""]), dtype=np.uint8)
        symbols = self.inner[joined]
        symbols[ends - 2] = self.final[joined[ends - 2]]
        symbols[ends - 1] = -1
        self._merge(symbols)
        kept = symbols >= 0
        cuts = [0, *(np.cumsum(kept)[ends - 1] * 4).tolist()] if words else [0]
        packed = symbols[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _merge(self, symbols: np.ndarray) -> None:
        """Merge in place; merged-away positions become -2, word ends are -1."""
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Enter the pairs that start at ``places`` into the index."""
            ranks = self.rank(symbols[places], symbols[after[places]])
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0):]
            if len(order) == 0:
                return
            ranks, places = ranks[order], places[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rank = int(ranks[a])
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(places[a:b])

        note(np.flatnonzero(symbols[:-1] >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right = self.pairs[rank]
            found = np.concatenate(positions.pop(rank))
            found = found[(symbols[found] == left) & (symbols[after[found] % len(symbols)] == right)]
            if left == right:
                found = _without_overlaps(np.unique(found), after)
            if len(found) == 0:
                continue
            gone = after[found]
            symbols[found], symbols[gone] = self.merged[rank], -2
            followers = after[gone]
            after[found], before[followers] = followers, found
            leaders = before[found]
            leaders = leaders[leaders >= 0]
            note(np.concatenate([found, leaders[symbols[leaders] >= 0]]))


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _without_overlaps(found: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that share a symbol, as in a run of equal ones, every second from the first."""
    kept, taken = [], -1
    for at, following in zip(found.tolist(), after[found].tolist(), strict=True):
        if at != taken:
            kept.append(at)
            taken = following
    return np.array(kept, dtype=np.int64)


class Encoder:
    """Encodes blocks of texts; remembers the tokens of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.index = PairIndex(vocabulary)
        if vocabulary.pattern != SPLIT:
            raise ValueError(f"unknown split pattern {vocabulary.pattern}")
        self.split_latin = re.compile(SPLIT_LATIN).findall
        self.beyond_latin = re.compile("[\u0250-\U0010ffff]").search
        self.split_any = regex.compile(SPLIT).findall
        self.specials = {k: np.array([v], "<u4").tobytes() for k, v in vocabulary.specials.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text, normalised; special tokens are words of their own."""
        found = []
        for k, part in enumerate(self.cut.split(text)):
            if k % 2:
                found.append(part)
            else:  # each character is lowered alone, so a final sigma is not special
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                latin = plain.isascii() or not self.beyond_latin(plain)
                found += self.split_latin(plain) if latin else self.split_any(plain)
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self.words(text or "") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        known.update(self.specials)
        new = list({w for words in split for w in words if w not in known})
        known.update(zip(new, self.index.encode(new), strict=True))
        return [b"".join([known[w] for w in words]) for words in split]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
           output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as ``output``, an array of integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for block in text_blocks(batches, text, BLOCK_BYTES):
            packed = encoder.encode(block.column(text).to_pylist())
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = np.frombuffer(b"".join(packed), dtype="<i4")
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*block.columns, lists], names=[*block.schema.names, output])

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids",
           output: str = "decoded") -> DataFrame:
    """``docs`` with the text of each id list as ``output``: its tokens, joined by blanks."""
    names = {i: t for t, i in [*vocabulary.tokens.items(), *vocabulary.specials.items()]}
    listed = [names.get(i, "") for i in range(max(names) + 1)]
    shared = docs.sparkSession.sparkContext.broadcast(listed)
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value)
        for batch in batches:
            lists = batch.column(ids)
            if isinstance(lists, pa.ChunkedArray):
                lists = lists.combine_chunks()
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            texts = pa.ListArray.from_arrays(offsets, tokens.take(lists.flatten()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(texts, " ")],
                                             names=[*batch.schema.names, output])

    return docs.mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` that of the decoded text in UTF-8. Equal digests mean that two
    runs, or two tokenizers, agree on a whole corpus without moving its tokens.
    """
    import hashlib

    decoded = decode(encode(docs.select("doc_id", "text"), vocabulary).drop("text"), vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            counts = lists.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(counts)]).tolist()
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            digests = [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 batch.column("decoded")], names=["doc_id", "n_tokens", "ids_sha256", "decoded"])

    digested = decoded.mapInArrow(run, T.StructType([
        decoded.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded", T.StringType())]))
    return digested.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
