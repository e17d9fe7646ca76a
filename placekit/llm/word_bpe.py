"""BPE with word ends, encoded by guessing tokens and checking the guess.

Merging a word pair by pair is slow, and the result is nearly always what a much simpler rule
gives: take the longest token that matches, then the next. Such a guess is the true encoding if no
merge reaches across any boundary between its tokens, which depends on two neighbours at a time.
The guesses of many words are therefore checked together, one array operation per step, and only
the words with a failing pair are merged exactly.

Texts are normalised and split as the tokenizer's file states: NFC, lower case, white space dropped;
contractions, runs of letters, single digits and runs of other characters are words. Texts with characters
that are too new for Python's tables are left to the ``tokenizers`` library.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from placekit.llm.byte_bpe import byte_characters
from placekit.llm.storage import slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")
#: Characters that Python's own split takes for white space and Unicode doesn't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: Stands for the end of a word inside this module; no byte has it as its character.
END = " "
#: Words, and stretches between white space, that a worker remembers.
KNOWN = 300_000
NEVER = np.int64(1) << 40


class WordBpe:
    """Encodes texts to ids and to the text that decoding the ids gives."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        if spec["model"]["end_of_word_suffix"] != "</w>" or spec["decoder"]:
            raise ValueError("not a BPE vocabulary with word ends")
        self._tokens = {i: token for token, i in vocabulary.items()}
        self._ids = {self._inner(token): i for token, i in vocabulary.items()}
        self._reach: dict[str, int] = {}  # the longest token that starts with these three characters
        for token in self._ids:
            self._reach[token[:3]] = max(len(token), self._reach.get(token[:3], 0))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self._characters = {byte: c for c, byte in byte_characters().items()}
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._content = content
        self._too_new: set[str] = set()  # stretches with characters that Python doesn't know
        self._tokens |= {i: token for token, i in self._added.items()}
        self._split_added = regex.compile("|".join(map(regex.escape, self._added)) or r"(?!)")
        self._prepare_checks()
        self._words: dict[str, tuple[bytes, str]] = {}
        self._chunks: dict[str | int, tuple[bytes, str]] = {}

    @staticmethod
    def _inner(token: str) -> str:
        return token[:-4] + END if token.endswith("</w>") and len(token) > 4 else token

    def _prepare_checks(self) -> None:
        """How each token comes about: the rank of its last merge and the two tokens merged."""
        size = max(self._ids.values()) + 1
        self._rank = np.full(size, NEVER)
        self._left, self._right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for token, i in self._ids.items():
            found, last = self._merged(token)
            if found == [i]:
                self._rank[i] = -1 if last is None else self._merges[last][0]
                self._left[i], self._right[i] = last or (i, i)
        self._size = size
        keys = np.array([a * size + b for a, b in self._merges], np.int64)
        order = np.argsort(keys)
        self._pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.array([r for r, _ in self._merges.values()], np.int64)[order], NEVER)

    def _merged(self, word: str) -> tuple[list[int], tuple[int, int] | None]:
        """Exact merging, lowest rank first, and the last pair merged. ``word`` may end in END."""
        symbols = list(word)
        if word.endswith(END):
            symbols[-2:] = [word[-2:]]
        ids = [self._ids[s] for s in symbols]
        if len(ids) > 64:
            return self._merged_long(ids)
        merge, none, last = self._merges.get, (NEVER, 0), None
        found = [merge(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best is none:
                break
            i = found.index(best)
            last = ids[i], ids[i + 1]
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merge((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = merge((ids[i], ids[i + 1]), none)
        return ids, last

    def _merged_long(self, ids: list[int]) -> tuple[list[int], tuple[int, int] | None]:
        """The same with a queue of pairs, for words whose length would make searching slow."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self._merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self._merges]
        heapq.heapify(heap)
        last = None
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else len(ids)
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            last, ids[i], ids[j], after[i] = pair, self._merges[pair][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                self._push(heap, i, ids[i], ids[after[i]])
            if before[i] >= 0:
                self._push(heap, before[i], ids[before[i]], ids[i])
        return [i for i in ids if i >= 0], last

    def _push(self, heap: list, place: int, a: int, b: int) -> None:
        if (a, b) in self._merges:
            heapq.heappush(heap, (self._merges[a, b][0], place, (a, b)))

    def _guess(self, word: str) -> list[int]:
        """The longest matching tokens from left to right; empty if that leads nowhere."""
        found, start, n, known = [], 0, len(word), self._ids.get
        while start < n:
            end = start + self._reach.get(word[start : start + 3], 2)
            if end > n:
                end = n
            # The end of the word belongs to the last character and can't stand alone.
            while (i := known(word[start:end])) is None or end == n - 1:
                end -= 1
                if end <= start:
                    return []
            found.append(i)
            start = end
        return found

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b, side by side, stay as they are.

        Goes back in time from the finished tokens to their characters. At each moment the last
        part of a and the first part of b are neighbours; had their own merge come before either
        of them was used up, it would have crossed the boundary.
        """
        fine = (self._rank[a] < NEVER) & (self._rank[b] < NEVER)
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        active = np.flatnonzero(fine)
        x, y = a.copy(), b.copy()
        while len(active):
            keys = x[active] * self._size + y[active]
            at = np.searchsorted(self._pair_keys, keys)
            rank = np.where(self._pair_keys[at] == keys, self._pair_ranks[at], NEVER)
            # Of equal merges the left one comes first.
            crossed = (rank < until_a[active]) & (rank <= until_b[active]) & (rank < NEVER)
            fine[active[crossed]] = False
            active = active[~crossed]
            made_a, made_b = self._rank[x[active]], self._rank[y[active]]
            whole = (made_a >= 0) | (made_b >= 0)
            active, made_a, made_b = active[whole], made_a[whole], made_b[whole]
            back_a = made_a > made_b
            of_a, of_b = active[back_a], active[~back_a]
            until_a[of_a], x[of_a] = made_a[back_a], self._right[x[of_a]]
            until_b[of_b], y[of_b] = made_b[~back_a], self._left[y[of_b]]
        return fine

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of normalised words."""
        spelled = ["".join(map(self._characters.__getitem__, w.encode())) + END for w in words]
        guesses = [self._guess(word) for word in spelled]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter((i for guess in guesses for i in guess), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        failing = sizes == 0
        failing[word[self._rank[ids] == NEVER]] = True
        inside = np.flatnonzero(word[:-1] == word[1:])
        pairs, of_pair = np.unique(ids[inside] * self._size + ids[inside + 1], return_inverse=True)
        fine = self._compatible(pairs // self._size, pairs % self._size)
        failing[word[inside[~fine[of_pair]]]] = True
        for i in np.flatnonzero(failing).tolist():
            guesses[i] = self._merged(spelled[i])[0]
        return guesses

    def _learn(self, chunks: list[str]) -> None:
        """Encode new stretches between white space and remember them."""
        found = [[chunk] if chunk.isalpha() else WORDS.findall(chunk) for chunk in chunks]
        new = list({word for words in found for word in words}.difference(self._words))
        for word, ids in zip(new, self.encode_words(new)):
            self._words[word] = array("I", ids).tobytes(), " ".join(map(self._tokens.__getitem__, ids))
        for chunk, words in zip(chunks, found):
            parts = [self._words[word] for word in words]
            self._chunks[chunk] = parts[0] if len(parts) == 1 else self._joined(parts)

    @staticmethod
    def _joined(parts: list[tuple[bytes, str]]) -> tuple[bytes, str]:
        return b"".join([ids for ids, _ in parts]), " ".join([tokens for _, tokens in parts if tokens])

    def _parts(self, text: str) -> list[str | int]:
        """A text's normalised stretches between white space, and the ids of added tokens."""
        if any(token in text for token in self._added):
            parts: list[str | int] = []
            start = 0
            for match in self._split_added.finditer(text):
                parts += [*self._normalised(text[start : match.start()]), self._added[match[0]]]
                start = match.end()
            return parts + self._normalised(text[start:])
        return self._normalised(text)

    @staticmethod
    def _normalised(text: str) -> list[str]:
        # Character by character, a capital sigma becomes the same letter at a word's end.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [c for c in SPACES.split(text) if c] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """(ids as little-endian unsigned 32-bit integers, decoded text) of each text."""
        parts = [self._parts(text) for text in texts]
        for known in (self._chunks, self._words, self._too_new):
            if len(known) > KNOWN:
                known.clear()
        new = {part for found in parts for part in found if part not in self._chunks}
        added = {part for part in new if isinstance(part, int)}
        self._learn(list(new - added))
        for i in added:
            self._chunks[i] = (array("I", [i]).tobytes(), self._tokens[i])
        self._too_new.update(c for c in new - added if not c.isascii() and any(unicodedata.category(x) == "Cn" for x in c))
        for text, found in zip(texts, parts):
            if self._too_new and not self._too_new.isdisjoint(found):
                ids = self._library.encode(text, add_special_tokens=False).ids
                yield array("I", ids).tobytes(), self._library.decode(ids, skip_special_tokens=False)
            else:
                yield self._joined([self._chunks[part] for part in found])

    @functools.cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._content.decode())


@functools.lru_cache(maxsize=2)
def word_bpe(content: bytes) -> WordBpe:
    """The encoder of a tokenizer file's content, built once per Python worker."""
    return WordBpe(content)


def encoded_documents(docs: DataFrame, tokenizer: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every document; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(tokenizer)
        for batch in batches:
            for part in slices(batch, 1):
                found = list(encoder.encode([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(ids) // 4 for ids, _ in found], pa.int64()),
                        pa.array([sha256(ids).hexdigest() for ids, _ in found], pa.string()),
                        pa.array([sha256(decoded.encode()).hexdigest() for _, decoded in found], pa.string()),
                    ],
                    [doc_id, "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(doc_id, text)
    schema = rows.drop(text).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return rows.mapInArrow(run, schema)
