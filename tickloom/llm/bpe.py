"""Byte-pair encoding by a tokenization automaton.

A byte-pair vocabulary is a list of merges. The automaton accepts exactly the
token sequences that merging would produce, so the encoding of a word is the
one accepted path whose arc labels spell the word; decoding concatenates the
labels of a path.

It is built merge by merge. At first, one state loops over all bytes. The
merge ``u + v -> t`` adds a gadget: the state reached by ``u`` loses its arc
``v``, and wherever ``u`` then ``v`` led, a new arc ``t`` leads. So an arc
``t`` leaves the state after ``u`` only if

* the arc existed when the later of the two was made: if ``t`` is later, the
  arc of its left part must still have been there; if ``u`` is later, its
  state is a copy of the state after its right part; and
* no merge ``u + t`` removed it since.

A vocabulary of 50,000 tokens has some 2.5 billion (state, arc) pairs, so the
table holds those transitions that texts have used: each is worked out once
by the two rules and then looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.shipping import ship_package
from tickloom.sources.tables import read_table

#: How byte-level vocabularies cut a text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = 1 << 60
SPACE_RUN = re.compile(r" (?:\s|\Z)")
SPACE_AHEAD = re.compile(r" (?=\S)")
#: Memory for remembered words and transitions, and for stretches, in one worker;
#: beyond it, it starts anew. Entries and their characters count with about what they take.
MAX_BYTES = 160 << 20
ENTRY_BYTES = 200
CHARACTER_BYTES = 12
#: Stretches of a text that are looked up at once.
SLICE = 10_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenizationAutomaton:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 special: dict[str, int] | None = None):
        alphabet = byte_alphabet()
        self.special = special or {}
        self.label = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()
                      if token not in self.special}
        self.label |= {i: text.encode() for text, i in self.special.items()}
        self.token = {self.label[i]: i for token, i in vocabulary.items() if token not in self.special}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}      # token -> the merge that made it
        self.removed: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            u, v, t = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.removed.setdefault((u, v), rank)
            if t not in self.made:
                self.made[t], self.parts[t] = rank, (u, v)
        self.arcs: dict[tuple[int, int], int] = {}
        self.stretches: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(WORD_PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Labels that merging their own bytes would not give are never used.
        whole = set(self.token.values()) - self.parts.keys()
        whole = {t for t in whole if len(self.label[t]) == 1}
        for t, (u, v) in self.parts.items():
            if u in whole and v in whole and self.lifetime(u, v) >= self.made[t]:
                whole.add(t)
        self.token = {label: t for label, t in self.token.items() if t in whole}
        longer: dict[bytes, set[int]] = {}
        for label in self.token:
            longer.setdefault(label[:4], set()).add(len(label))
        self.sizes: dict[bytes, tuple[int, ...]] = {}  # label lengths to try, by the next four bytes
        for start, sizes in longer.items():
            if len(start) == 4:
                self.sizes[start] = tuple(sorted(sizes, reverse=True)) + self._short_sizes(start[:3])
        self.fixed_sizes = dict(self.sizes)
        self.word_bytes = self.stretch_bytes = 0

    def make_room(self) -> None:
        """Forget words and what was worked out for them once that takes too much memory."""
        entries = len(self.words) + len(self.arcs) + len(self.sizes) - len(self.fixed_sizes)
        if self.word_bytes + ENTRY_BYTES * entries > MAX_BYTES:
            self.words.clear()
            self.arcs.clear()
            self.sizes = dict(self.fixed_sizes)
            self.word_bytes = 0

    def _short_sizes(self, start: bytes) -> tuple[int, ...]:
        return tuple(n for n in range(len(start), 0, -1) if start[:n] in self.token)

    def lifetime(self, after: int, arc: int) -> int:
        """The merge that removed ``arc`` from the state reached by ``after``;
        -1 if it never existed, NEVER if it is still there."""
        found = self.arcs.get((after, arc))
        if found is None:
            state_made, arc_made = self.made.get(after, -1), self.made.get(arc, -1)
            if arc_made > state_made:
                # Of three equal tokens the first two merge, so a merge that
                # takes the arc away here cannot also build on it.
                exists = self.lifetime(after, self.parts[arc][0]) > arc_made
            elif state_made > arc_made:
                exists = self.lifetime(self.parts[after][1], arc) >= state_made
            elif arc_made >= 0:  # one merge made both: look at the state before it
                exists = self.lifetime(self.parts[after][1], self.parts[arc][0]) >= arc_made
            else:
                exists = True
            found = self.removed.get((after, arc), NEVER) if exists else -1
            self.arcs[after, arc] = found
        return found

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Follow arcs through ``word``, longest labels first, backing out of
        dead ends; an arc that led to a dead end is not taken again."""
        whole = self.token.get(word)
        if whole is not None:
            return (whole,)
        label_of, arcs, sizes, size = self.token.get, self.arcs.get, self.sizes, len(word)
        path, starts, start, last = [], [], 0, -1
        dead: set[tuple[int, int]] = set()
        while start < size:
            ahead = word[start:start + 4]
            tries = sizes.get(ahead)
            if tries is None:
                tries = sizes[ahead] = self._short_sizes(ahead)
            for n in tries:
                end = start + n
                token = label_of(word[start:end]) if end <= size else None
                if token is not None and (last < 0 or (arcs((last, token)) or self.lifetime(last, token)) == NEVER) \
                        and (not dead or (start, token) not in dead):
                    path.append(token)
                    starts.append(start)
                    start, last = end, token
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                start = starts.pop()
                dead.add((start, path.pop()))
                last = path[-1] if path else -1
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of special tokens give those."""
        out: list[int] = []
        for k, piece in enumerate(self.cut.split(text) if self.cut else [text]):
            if k % 2:
                out.append(self.special[piece])
            elif piece:
                self._encode_plain(piece, out)
        return out

    def _encode_plain(self, text: str, out: list[int]) -> None:
        # A space with a visible character after it always starts a word, so
        # the stretches between such spaces encode independently.
        first, *rest = SPACE_AHEAD.split(text) if SPACE_RUN.search(text) else text.split(" ")
        out.extend(self._encode_stretch(first))
        known = self.stretches
        for at in range(0, len(rest), SLICE):
            part = rest[at:at + SLICE]
            for stretch in set(part).difference(known):
                known[stretch] = self._encode_stretch(" " + stretch)
                self.stretch_bytes += CHARACTER_BYTES * len(stretch)
            out.extend(chain.from_iterable(map(known.__getitem__, part)))
            if self.stretch_bytes + ENTRY_BYTES * len(known) > MAX_BYTES:
                known.clear()
                self.stretch_bytes = 0

    def _encode_stretch(self, text: str) -> tuple[int, ...]:
        found, known, out = self.split.findall(text), self.words, []
        for word in found:
            ids = known.get(word)
            if ids is None:
                self.make_room()
                ids = known[word] = self.encode_word(word.encode())
                self.word_bytes += CHARACTER_BYTES * len(word)
            out.append(ids)
        return out[0] if len(out) == 1 else tuple(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        """The text that a path's labels spell; broken UTF-8 gives U+FFFD."""
        return b"".join(map(self.label.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def build_automaton(vocabulary_file: bytes) -> TokenizationAutomaton:
    """The automaton of a tokenizer file's content (byte-level BPE as JSON)."""
    content = json.loads(vocabulary_file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    return TokenizationAutomaton(content["model"]["vocab"], merges, special)


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text",
                     id_column: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Returns one row per input row: the id column, ``n_tokens``, ``ids`` (if
    asked for) and SHA-256 digests of the comma-joined ids and of the decoded
    text. A null text counts as empty: no tokens. Only the two named columns
    are read, so other columns may have any names. The vocabulary file is
    read where the job is planned and travels with it (about 1.5 MB).
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batches):
        automaton = build_automaton(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, ids_out, id_digests, text_digests = [], [], [], []
                for value in part.column(1):
                    ids = automaton.encode(value.as_py() or "")
                    counts.append(len(ids))
                    if with_ids:
                        ids_out.append(ids)
                    id_digests.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                    text_digests.append(hashlib.sha256(automaton.decode(ids).encode()).hexdigest())
                columns = [part.column(0), pa.array(counts, pa.int64())]
                names = ["id", "n_tokens"]
                if with_ids:
                    columns.append(pa.array(ids_out, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(id_digests), pa.array(text_digests)],
                    names + ["ids_sha256", "decoded_sha256"])

    narrow = docs.select(docs[id_column].cast("long").alias("id"), docs[text].alias("text"))
    schema = "id long, n_tokens long, " + ("ids array<int>, " if with_ids else "") + \
        "ids_sha256 string, decoded_sha256 string"
    return narrow.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, base_dir: str,
                      vocabulary_path: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_table(spark, base_dir, "documents"), path, with_ids=False)
