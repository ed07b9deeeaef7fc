"""Token ids of a BPE vocabulary with word ends, and the text they stand for.

A word's tokens follow from its prefixes: each prefix has exactly one last token, the one that
fits behind the last token of what comes before it. A batch's distinct words form a trie that
is walked depth first, so the prefixes that words share are worked out once, and a word's ids
are read off its path backwards.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.shared import slices

# Text encoded at once, and pieces whose ids a Python worker remembers.
SLICE_BYTES = 4 << 20
REMEMBERED = 400_000
# Pairs of neighbouring tokens whose fit it remembers.
REMEMBERED_PAIRS = 1 << 18


# Tokens are looked up by their last characters first; shorter ones are always tried.
TAIL = 3
SHORT = (2, 1)


def _sizes_by_tail(tokens: dict[str, int]) -> dict[str, tuple[int, ...]]:
    """The lengths, from the longest down, of tokens that end in each TAIL of characters."""
    sizes: dict[str, set[int]] = {}
    for token in tokens:
        if len(token) >= TAIL:
            sizes.setdefault(token[-TAIL:], set()).add(len(token))
    return {tail: (*sorted(own, reverse=True), *SHORT) for tail, own in sizes.items()}


class WordBpe:
    """Encodes and decodes with a BPE file of the tokenizers library that marks word ends.

    The file's normalizer and pre-tokenizer are used as they are; they must drop white space.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer_file)
        self.normalize, self.cut_words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary, suffix = described["model"]["vocab"], described["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.spelled = {i: t for t, i in (vocabulary | self.special).items()}
        # Tokens inside a word, and those that end one, by their text without the mark.
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(suffix)}
        self.final = {t.removesuffix(suffix): i for t, i in vocabulary.items() if t.endswith(suffix)}
        self.inner_sizes, self.final_sizes = _sizes_by_tail(self.inner), _sizes_by_tail(self.final)
        # The order in which pairs merge, and the pair that each token was merged from.
        self.order: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(described["model"]["merges"]):
            pair = vocabulary[a], vocabulary[b]
            self.order[pair] = rank
            self.halves[vocabulary[a + b]] = pair
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)
        self.known: dict[str, bytes] = {"": b""}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stood at one side of ``token`` while it was merged, and when that was merged further."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.halves:
                return found
            pair = self.halves[token]
            token, until = pair[side], self.order[pair]

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge crosses from token ``left`` into token ``right`` behind it."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                # Of equal merges the leftmost comes first.
                if self.order.get((a, b), float("inf")) < a_until and self.order[a, b] <= b_until:
                    return False
        return True

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        encoded, fits = {}, self.fits
        # The last token of each prefix on the way to the current word, and where it starts.
        tokens: list[int] = []
        starts: list[int] = []
        before = ""
        # In sorted order, each word branches off the path of the one before.
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(tokens), size - 1)
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del tokens[shared:], starts[shared:]
            for end in range(shared + 1, size + 1):
                known, sizes = (self.inner, self.inner_sizes) if end < size else (self.final, self.final_sizes)
                for length in sizes.get(word[end - TAIL : end], SHORT) if end >= TAIL else SHORT:
                    start = end - length
                    if start >= 0:
                        token = known.get(word[start:end])
                        if token is not None and (start == 0 or fits(tokens[start - 1], token)):
                            break
                if end < size:
                    tokens.append(token)
                    starts.append(start)
            ids = array("I", (token,))
            while start:
                ids.append(tokens[start - 1])
                start = starts[start - 1]
            ids.reverse()
            encoded[word] = ids.tobytes()
            before = word
        return encoded

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of ``pieces``, texts between spaces."""
        normal = self.normalize(" ".join(pieces)).split(" ")
        if len(normal) != len(pieces):  # some hold other white space
            normal = [self.normalize(p) for p in pieces]
        # Letters alone are one word; only other pieces are cut.
        single, mixed, mixed_text = {}, [], []
        for piece, text in zip(pieces, normal):
            if text.isascii() and text.isalpha():
                single[piece] = text
            else:
                mixed.append(piece)
                mixed_text.append(text)
        words = self.cut_words(" ".join(mixed_text)) if mixed else []
        # A word of ASCII letters is a piece as well, so it may be known as that.
        known = self.known
        ids = {word: known[word] for word in {word for word, _ in words}.union(single.values()) if word in known and word.isalpha() and word.isascii()}
        ids |= self.encode_words({word for word, _ in words}.union(single.values()).difference(ids))
        for piece, word in single.items():
            known[piece] = known[word] = ids[word]
        at = end = 0
        for piece, text in zip(mixed, mixed_text):
            end += len(text) + 1
            own = []
            while at < len(words) and words[at][1][0] < end:
                own.append(ids[words[at][0]])
                at += 1
            known[piece] = b"".join(own)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        known = self.known
        new = [piece for piece in set().union(*split) if piece not in known]
        special = [p for p in new if self.special_text and self.special_text.search(p)]
        parts = {p: self.special_text.split(p) for p in special}
        plain = set(new).difference(special).union(*parts.values()).difference(self.special, known)
        if plain:
            self._learn(list(plain))
        for piece, own in parts.items():
            known[piece] = b"".join(array("I", (self.special[p],)).tobytes() if p in self.special else known[p] for p in own)
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` as the vocabulary spells them, with spaces between."""
        return " ".join(map(self.spelled.__getitem__, array("I", ids)))


@lru_cache(1)
def _loaded(tokenizer_file: str) -> WordBpe:
    """One encoder for all tasks of a Python worker."""
    return WordBpe(tokenizer_file)


def _mapped(tokenizer_file: str, column: str, columns: Callable[[WordBpe, pa.Array], list[pa.Array]], names: list[str]) -> Callable:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, column, SLICE_BYTES):
                bpe = _loaded(tokenizer_file)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns(bpe, rows.column(column))], names=names)

    return apply


def _encoded(bpe: WordBpe, texts: pa.Array) -> list[pa.Array]:
    ids = bpe.encode([text or "" for text in texts.to_pylist()])
    return [pa.array(ids, pa.binary()), _decoded(bpe, ids)]


def _decoded(bpe: WordBpe, ids: list[bytes]) -> pa.Array:
    return pa.array([bpe.decode(i) for i in ids], pa.string())


def encode_words(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text), and decode it again.

    One row per input row: ``doc_id``, ``ids`` (the token ids, little-endian unsigned 32-bit
    integers end to end) and ``decoded`` (the tokens that the ids stand for, as the vocabulary
    spells them, joined by spaces). A special token spelled out in a text is that token. A null
    or empty text has no ids. Repeated rows stay, and other columns are ignored.
    """
    work = _mapped(tokenizer_file, "text", _encoded, ["doc_id", "ids", "decoded"])
    return docs.select("doc_id", "text").mapInArrow(work, docs.select("doc_id").schema.add("ids", "binary").add("decoded", "string"))


def decode_words(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The texts that stored ``ids`` of ``encoded`` (doc_id, ids) stand for: ``doc_id``, ``decoded``."""
    work = _mapped(tokenizer_file, "ids", lambda bpe, ids: [_decoded(bpe, [i or b"" for i in ids.to_pylist()])], ["doc_id", "decoded"])
    return encoded.select("doc_id", "ids").mapInArrow(work, encoded.select("doc_id").schema.add("decoded", "string"))
