"""Encodes texts with a word-level BPE vocabulary through a trie of their words.

Distinct words go into a trie. A depth-first walk finds for every prefix the
last token of its encoding. That token decides the whole encoding: what comes
before it is the encoding of the shorter prefix. So a shared prefix is encoded
once, however many words start with it.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

NEVER = 1 << 60
#: Distinct words whose encodings a task keeps; beyond it the store starts anew.
KEPT_WORDS = 400_000
#: Whole-word marker of the vocabulary.
WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TrieEncoder:
    """Encodes words of one vocabulary file."""

    def __init__(self, spec: dict):
        import regex

        model = spec["model"]
        self.ids = model["vocab"]
        self.strings = {i: s for s, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern).findall
        self.spaces = regex.compile(r"\s+")
        self.letters = dict(enumerate(byte_letters()))
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {}
        #: token: (its halves, the rank that joins them); single letters have none.
        self.halves: dict[str, tuple[str, str, int]] = {}
        letters = set(self.letters.values())
        self.tokens = letters | {c + WORD_END for c in letters}
        for rank, pair in enumerate(pairs):
            self.rank.setdefault(pair, rank)
        self.adjacent = cache(self._adjacent)
        for rank, (left, right) in enumerate(pairs):
            whole = left + right
            if whole not in self.tokens and left in self.tokens and right in self.tokens \
                    and self._joins_before(left, right) == rank:
                self.halves[whole] = (left, right, rank)
                self.tokens.add(whole)
        self.longest = max(len(t.removesuffix(WORD_END)) for t in self.tokens)
        self.words: dict[str, tuple[str, str]] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts at one edge of a token, smallest first, each with the rank that absorbs it."""
        parts, absorbed = [], NEVER
        while True:
            parts.append((token, absorbed))
            if token not in self.halves:
                return parts[::-1]
            absorbed = self.halves[token][2]
            token = self.halves[token][side]

    def _joins_before(self, left: str, right: str) -> int:
        """The rank of the first merge across the border of two neighbours; NEVER if there is none.

        Merges happen by rank, equal ones from the left. The parts at the border
        grow side by side until a merge across it comes first.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_next), (y, y_next) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            if across < x_next and across <= y_next:
                return across
            if x_next == NEVER and y_next == NEVER:
                return NEVER
            if x_next <= y_next:
                i += 1
            else:
                j += 1

    def _adjacent(self, left: str, right: str) -> bool:
        return self._joins_before(left, right) == NEVER

    def _last(self, path: list[str], states: list, end: str) -> tuple:
        """(last token, state before it) of the letters in ``path``, given the states of its prefixes."""
        shorter = states[len(path) - 1]
        if shorter is not None:  # most often the last token grows
            token = shorter[0] + path[-1] + end
            if token in self.tokens and (shorter[1] is None or self.adjacent(shorter[1][0], token)):
                return token, shorter[1]
        tail = "".join(path[-self.longest:])
        for size in range(1, len(tail) + 1):
            token = tail[-size:] + end
            if token in self.tokens:
                before = states[len(path) - size]
                if before is None or self.adjacent(before[0], token):
                    return token, before
        raise ValueError(f"no encoding for {tail!r}")

    def add_words(self, words: set[str]) -> None:
        """Encode distinct words: build their trie, then walk it depth-first.

        The walk keeps one list of letters and one of states, cut back to where
        each branch leaves them, so its cost grows with the letters alone.
        """
        root: dict = {}
        for word in words:
            node = root
            for letter in "".join(map(self.letters.__getitem__, word.encode())):
                node = node.setdefault(letter, {})
            node[""] = word
        path, states = [], [None]
        stack = [(letter, below, 0) for letter, below in root.items()]
        while stack:
            letter, node, depth = stack.pop()
            del path[depth:], states[depth + 1:]
            if not letter:
                self.words[node] = self._spell(self._last(path, states, WORD_END))
                continue
            path.append(letter)
            inner = len(node) > 1 or "" not in node
            states.append(self._last(path, states, "") if inner else None)
            stack += [(following, below, depth + 1) for following, below in node.items()]

    def _spell(self, state: tuple | None) -> tuple[str, str]:
        """(ids, token strings) of a word, each joined by spaces."""
        tokens = []
        while state is not None:
            tokens.append(state[0])
            state = state[1]
        ids = [self.ids[t] for t in reversed(tokens)]
        return " ".join(map(str, ids)), " ".join([self.strings[i] for i in ids])

    def split(self, text: str) -> list[str]:
        """The normalised words and marks of a text; special tokens stay whole."""
        if "<|" not in text:
            return self._split(text)
        found = []
        for part in self.special_at.split(text):
            found += [part] if part in self.special else self._split(part)
        return found

    def _split(self, text: str) -> list[str]:
        text = self.spaces.sub(" ", unicodedata.normalize("NFC", text)) if not text.isascii() else text
        # A capital sigma is lowered alike everywhere in a word.
        return self.pieces(text.replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """(ids, decoded text) of each text, ids joined by spaces."""
        split = [self.split(text) for text in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        new = {piece for pieces in split for piece in pieces if piece not in self.words}
        for special in new & self.special.keys():
            self.words[special] = (str(self.special[special]), special)
            new.remove(special)
        self.add_words(new)
        for pieces in split:
            both = [self.words[p] for p in pieces]
            yield " ".join([b[0] for b in both]), " ".join([b[1] for b in both])


@cache
def load_encoder(path: str) -> TrieEncoder:
    """The encoder of a vocabulary file, once in each Python worker."""
    with open(path, encoding="utf-8") as file:
        return TrieEncoder(json.load(file))


def encode_texts(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, digests: bool = False) -> DataFrame:
    """(id, n_tokens, ids, decoded) of every document's whole text.

    ``ids`` and ``decoded`` are the token ids and strings joined by single
    spaces, as the vocabulary has no decoder of its own; with ``digests`` they
    are their SHA-256 instead. A null text counts as empty and has no tokens.
    ``vocabulary`` is a file that every executor can read. No shuffle: each
    task builds tries over its own words.
    """
    shorten = (lambda s: hashlib.sha256(s.encode()).hexdigest()) if digests else (lambda s: s)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [(0 if not ids else ids.count(" ") + 1, shorten(ids), shorten(decoded))
                        for ids, decoded in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                counts, ids, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    names=[id_col, "n_tokens", "ids", "decoded"])

    rows = docs.select(id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, ids string, decoded string")
