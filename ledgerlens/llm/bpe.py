"""Byte-pair encoding with forced boundaries, and decoding.

A merge can only join two neighbouring bytes that stand side by side inside
some vocabulary token.  Wherever a word holds a pair of bytes that no token
holds, a cut is certain, so the fragments between such cuts are encoded on
their own and their ids concatenated; the ids equal those of the whole text.
Fragments and words repeat far more often than texts, so each worker keeps the
ids of those it has met.
"""

from __future__ import annotations

import contextlib
import functools
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.arrow import add_columns, int_lists

WORD_END = "</w>"
SEPARATORS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Texts encoded together: few enough for their words to stay in the processor's cache.
TOGETHER = 32
# Stands between the ids of two words while many are encoded together.
WORD_BREAK = np.array(-1, dtype="<i4")
# Control characters that str.split() takes for white space and the tokenizer does not.
NOT_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, checked for the parts this module implements."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    model = spec["model"]
    if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"]:
        raise ValueError(f"{path} is not a byte-pair vocabulary with word ends")
    return text


class Encoder:
    """Ids of words, found by fragment and kept up to a bounded number."""

    def __init__(self, spec_text: str, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        spec = json.loads(spec_text)
        vocab, merges = spec["model"]["vocab"], [tuple(m) for m in spec["model"]["merges"]]
        # Each word is encoded once, so the library need not remember it.
        self.inner = Tokenizer(models.BPE(vocab=vocab, merges=merges, cache_capacity=0))
        self.final = Tokenizer(models.BPE(vocab=vocab, merges=merges, cache_capacity=0, end_of_word_suffix=WORD_END))
        self.inner.pre_tokenizer = self.final.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # joinable[a, b]: some token holds byte characters a and b side by side.
        self.joinable = np.zeros((512, 512), dtype=bool)
        self.joinable[ord(" "), :] = self.joinable[:, ord(" ")] = True
        for token in vocab:
            codes = [ord(c) for c in token.removesuffix(WORD_END)]
            self.joinable[codes[:-1], codes[1:]] = True
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile("\n|" + pieces.replace("\\s", SEPARATORS))
        self.alphabet = _byte_alphabet()
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.tokens: dict[str, bytes] = {"\n": WORD_BREAK.tobytes()}

    def words_of(self, text: str) -> list[str]:
        if any(c in text for c in NOT_SEPARATORS):
            return [w for w in regex.split(f"[{SEPARATORS}]+", text) if w]
        return text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as packed little-endian 32-bit integers."""
        return [ids for first in range(0, len(texts), TOGETHER) for ids in self._encode_few(texts[first : first + TOGETHER])]

    def _encode_few(self, texts: list[str | None]) -> list[bytes]:
        split = [self.words_of(text or "") for text in texts]
        with self._holding(self.words, set().union(*split), self._encode_words):
            get = self.words.__getitem__
            return [b"".join(map(get, words)) for words in split]

    @contextlib.contextmanager
    def _holding(self, known: dict[str, bytes], wanted: set[str], find: Callable[[list[str]], dict[str, bytes]]) -> Iterator[None]:
        """The dictionary completed by what is wanted; what exceeds its size leaves it afterwards."""
        missing = list(wanted.difference(known))
        if missing:
            known.update(find(missing))
        yield
        if len(known) > self.remembered:
            for word in missing:
                del known[word]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Normalize and cut all words at once, then put the ids of their pieces together."""
        special = [w for w in words if "<" in w and self.special_pattern.search(w)]
        if special:
            plain = self._encode_words([w for w in words if w not in set(special)])
            return plain | {w: self._encode_around_special(w) for w in special}
        text = "\n".join(words)
        if not text.isascii():
            # Lower-casing goes letter by letter, without the special final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        pieces = self.pieces.findall(text.lower())
        with self._holding(self.tokens, set(pieces), self._encode_tokens):
            ids = b"".join(map(self.tokens.__getitem__, pieces))
        breaks = 4 * np.flatnonzero(np.frombuffer(ids, dtype="<i4") == WORD_BREAK)
        starts, ends = [0, *(breaks + 4).tolist()], [*breaks.tolist(), len(ids)]
        return {w: ids[a:b] for w, a, b in zip(words, starts, ends, strict=True)} if words else {}

    def _encode_around_special(self, word: str) -> bytes:
        parts = [p for p in self.special_pattern.split(word) if p]
        own = {p: self.special[p].to_bytes(4, "little") if p in self.special else self._encode_words([p])[p] for p in parts}
        return b"".join(own[p] for p in parts)

    def _encode_tokens(self, tokens: list[str]) -> dict[str, bytes]:
        """Cut tokens at byte pairs that no vocabulary entry holds and encode the fragments."""
        text = " ".join(tokens).encode().decode("latin-1").translate(self.alphabet)
        codes = np.frombuffer(text.encode("utf-16-le"), dtype="<u2")
        cuts = np.flatnonzero(~self.joinable[codes[:-1], codes[1:]]) + 1
        parted = np.insert(codes, cuts, ord(" "))
        fragments = parted.tobytes().decode("utf-16-le").split(" ")
        # A fragment is its token's last one unless a cut follows.
        last = np.ones(len(fragments), dtype=bool)
        last[np.cumsum(parted == ord(" "))[cuts + np.arange(len(cuts))] - 1] = False
        sizes, found = np.zeros(len(fragments), dtype=np.int64), []
        for model, own in ((self.inner, ~last), (self.final, last)):
            ids, sizes[own] = _merged(model, list(compress(fragments, own.tolist())))
            found.append(ids)
        ids = np.empty(sizes.sum(), dtype="<i4")
        of_last = np.repeat(last, sizes)
        ids[~of_last], ids[of_last] = found
        packed, ends = ids.tobytes(), (4 * np.cumsum(sizes)[last]).tolist()
        return {token: packed[a:b] for token, a, b in zip(tokens, [0, *ends[:-1]], ends, strict=True)}


def _merged(model, fragments: list[str], at_once: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all fragments, and how many each has; many go through the model as one text."""
    ids, sizes = [np.empty(0, dtype="<i4")], [np.empty(0, dtype=np.int64)]
    for first in range(0, len(fragments), at_once):
        part = fragments[first : first + at_once]
        encoding = model.encode(" ".join(part), add_special_tokens=False)
        sizes.append(np.bincount(encoding.word_ids, minlength=len(part)))
        ids.append(np.array(encoding.ids, dtype="<i4"))
    return np.concatenate(ids), np.concatenate(sizes)


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte: itself where printable, else one from 256 on.

    The space is left alone: it parts tokens here and never lies inside one.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others) if b != ord(" ")}


@functools.lru_cache(maxsize=1)
def encoder(spec_text: str) -> Encoder:
    """This process's encoder, kept between tasks."""
    return Encoder(spec_text)


def encode(df: DataFrame, tokenizer: str, text: str = "text", output: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    ``tokenizer`` is the path of the vocabulary file on the driver.  A null or
    empty text gives an empty array; strings of special tokens in a text give
    their ids.  ``keep`` names the columns to return beside the ids.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        own = encoder(spec.value)
        return lambda batch: [int_lists(own.encode(batch.column(text).to_pylist()))]

    return add_columns(df, [T.StructField(output, T.ArrayType(T.IntegerType()))], start, keep)


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", output: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add the text of every array of ids: its tokens, special ones too, joined by spaces.

    A null array gives null, an empty one an empty text; null or unknown ids are left out.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        names = json.loads(spec.value)
        by_id = {i: t for t, i in names["model"]["vocab"].items()} | {t["id"]: t["content"] for t in names["added_tokens"]}
        tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)])

        def decoded(batch: pa.RecordBatch) -> list[pa.Array]:
            lists = batch.column(ids)
            flat = lists.flatten()
            known = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), flat, None)
            offsets = pc.subtract(lists.offsets, lists.offsets[0])
            texts = pa.ListArray.from_arrays(offsets, tokens.take(known))
            joined = pc.binary_join(texts, " ") if not texts.flatten().null_count else pa.array(
                [" ".join(t for t in x if t is not None) for x in texts.to_pylist()], pa.string()
            )
            return [pc.if_else(lists.is_valid(), joined, None)]

        return decoded

    return add_columns(df, [T.StructField(output, T.StringType())], start, keep)
