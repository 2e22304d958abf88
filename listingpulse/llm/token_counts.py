"""Counts tokens of whole texts with a finite-state machine made from a tokenizer file.

A byte-level BPE tokenizer is compiled to a deterministic transducer. Its states say
which kind of piece is being read (letters, digits, other signs, white space) and which
tokens could still grow; each transition reads one byte and carries the change in the
number of tokens, as if the text ended there. States and transitions are made when first
met and then kept in one table for the life of a Python worker.

Texts are cut into chunks, and all chunks of a batch are read in step, one numpy
operation for each byte position. A chunk's body begins where any tokenizer begins a new
piece, so its tokens and last state are the same whatever came before. Its head is a map from
states to states and tokens, worked out for the states that can occur. The maps of a text's
chunks are composed by a prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from listingpulse.llm.words import text_bytes, text_groups

CHUNK_BYTES = 2048
MOST_STATES = 250_000  # beyond, a worker starts anew, so that its memory stays bounded
_SHIFT, _ZERO = 6, 32  # a transition is next state * 64 + change in tokens + 32


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Byte-pair merges: which tokens a piece of text has, and which may follow each other."""

    def __init__(self, spec: dict):
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer can be compiled")
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = {t["content"] for t in spec["added_tokens"]}
        self.tokens = {as_bytes(t) for t in model["vocab"] if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in self.ranks}
        self.longer = {t[:n] for t in self.tokens for n in range(len(t))}
        self._ends: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._follow: dict[tuple[bytes, bytes], bool] = {}

    def split(self, piece: bytes) -> list[bytes]:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def ends(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at a token's left (0) or right (1) end while it is merged, and the rank that ends it."""
        if (token, side) not in self._ends:
            found, part, until = [], token, len(self.ranks)
            while True:
                found.append((part, until))
                if part not in self.parts:
                    break
                until = self.ranks[self.parts[part]]
                part = self.parts[part][side]
            self._ends[token, side] = found
        return self._ends[token, side]

    def follows(self, last: bytes, token: bytes) -> bool:
        """Whether both stay as they are side by side; tokens of a piece do so pair by pair.

        They don't if, at some point, what stands on both sides of the gap merges
        first. Of equal ranks the leftmost goes first.
        """
        if (last, token) not in self._follow:
            if last:
                never = len(self.ranks)
                stays = not any(
                    (rank := self.ranks.get((a, b), never)) < never and rank < a_until and rank <= b_until
                    for a, a_until in self.ends(last, 1)
                    for b, b_until in self.ends(token, 0)
                )
            else:
                stays = self.split(token) == [token]
            self._follow[last, token] = stays
        return self._follow[last, token]


#: What is known within a piece: (bytes that may begin a token, token before them, tokens up to there less tokens so far).
Open = tuple[tuple[bytes, bytes, int], ...]
PIECE_START: Open = ((b"", b"", 0),)


class Table:
    """Transitions by state * 256 + byte, in an open hash table that numpy looks up in bulk."""

    def __init__(self):
        self.used, self.keys, self.values = 0, np.full(1 << 12, -1, np.int64), np.zeros(1 << 12, np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, or the free one where it would go, and what stands there."""
        slots = (keys * 0x9E3779B1 >> 12) & (len(self.keys) - 1)
        there = self.keys[slots]
        lost = np.flatnonzero((there != keys) & (there >= 0))
        while len(lost):
            slots[lost] = (slots[lost] + 1) & (len(self.keys) - 1)
            there[lost] = self.keys[slots[lost]]
            lost = lost[(there[lost] != keys[lost]) & (there[lost] >= 0)]
        return slots, there

    def add(self, key: int, value: int) -> None:
        if 2 * self.used >= len(self.keys):
            old, values = self.keys[self.keys >= 0], self.values[self.keys >= 0]
            self.used, self.keys, self.values = 0, np.full(2 * len(self.keys), -1, np.int64), np.zeros(2 * len(self.keys), np.int64)
            for k, v in zip(old.tolist(), values.tolist()):
                self.add(k, v)
        slot, last = (key * 0x9E3779B1 >> 12) & (len(self.keys) - 1), len(self.keys) - 1
        while self.keys[slot] >= 0:
            slot = (slot + 1) & last
        self.keys[slot], self.values[slot], self.used = key, value, self.used + 1


@dataclass(frozen=True, slots=True)
class State:
    """kind: '' before a piece, L letters, N digits, O other signs, S white space, or an apostrophe and what follows."""

    kind: str = ""
    piece: Open = PIECE_START
    pending: bytes = b""  # of an unfinished character
    held: str = ""  # last white-space character
    ahead: int = 0  # tokens of the white space without it, less those of all


@dataclass
class Transducer:
    spec: str
    states: list[State] = field(default_factory=list)

    def __post_init__(self):
        from tokenizers import Tokenizer

        self.merges = Merges(json.loads(self.spec))
        self.cut = Tokenizer.from_str(self.spec).pre_tokenizer.pre_tokenize_str
        self.special = [t["content"].encode() for t in json.loads(self.spec)["added_tokens"]]
        self.kinds: dict[str, str] = {}
        self.clear()

    def clear(self) -> None:
        self.states, self.ids = [], {}
        self.table = Table()
        self.id_of(State())

    def id_of(self, state: State) -> int:
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
        return self.ids[state]

    def kind_of(self, char: str) -> str:
        """The tokenizer's own view of a character: what it joins into one piece."""
        if char not in self.kinds:
            joins = lambda before: len(self.cut(before + char)) == 1
            self.kinds[char] = "L" if joins("a") else "N" if joins("1") else "O" if joins("!") else "S"
        return self.kinds[char]

    def grow(self, piece: Open, text: bytes) -> tuple[Open, int]:
        """Adds bytes to a piece; also gives the change in its number of tokens."""
        change = 0
        for i in range(len(text)):
            begun = [(head + text[i : i + 1], last, n) for head, last, n in piece]
            token, n = next((t, n + 1) for t, last, n in begun if t in self.merges.tokens and self.merges.follows(last, t))
            piece = tuple((t, last, m - n) for t, last, m in begun if t in self.merges.longer) + ((b"", token, 0),)
            change += n
        return piece, change

    def begin(self, char: str, space: str = "") -> tuple[State, int]:
        """A new piece, which may begin with one space."""
        kind = self.kind_of(char)
        piece, change = self.grow(PIECE_START, (space + char).encode())
        if kind == "S":
            return State("S", piece, held=char, ahead=-change), change
        return State("'" if char == "'" and not space else kind, piece), change

    def read(self, state: State, char: str) -> tuple[State, int]:
        kind = self.kind_of(char)
        if state.kind[:1] == "'":  # 's 't 'm 'd 're 've 'll are pieces of their own
            text = state.kind + char
            if text in ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll"):
                return State(), self.grow(PIECE_START, text.encode())[1] - sum(
                    self.grow(PIECE_START, c.encode())[1] for c in state.kind
                )
            if text in ("'r", "'v", "'l"):
                piece, change = self.grow(PIECE_START, char.encode())
                return State(text, piece), change
            state = State("L" if len(state.kind) > 1 else "O", state.piece)
        if state.kind == "S":
            if kind == "S":
                piece, change = self.grow(state.piece, char.encode())
                return State("S", piece, held=char, ahead=-change), change
            if state.held == " ":
                new, change = self.begin(char, " ")
                return new, change + state.ahead
            new, change = self.begin(char)
            return new, change + state.ahead + self.grow(PIECE_START, state.held.encode())[1]
        if state.kind == kind:
            piece, change = self.grow(state.piece, char.encode())
            return State(kind, piece), change
        return self.begin(char)

    def transition(self, number: int, byte: int) -> None:
        state = self.states[number]
        text = state.pending + bytes([byte])
        size = 1 if text[0] < 0xC0 else 2 if text[0] < 0xE0 else 3 if text[0] < 0xF0 else 4
        if len(text) < size:
            new, change = replace(state, pending=text), 0
        else:
            new, change = self.read(replace(state, pending=b""), text.decode(errors="replace"))
        self.table.add(number * 256 + byte, (self.id_of(new) << _SHIFT) + change + _ZERO)

    def run(self, data: np.ndarray, first: np.ndarray, last: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads data[first:last] of every lane, each from its state; gives end states and tokens."""
        order = np.argsort(first - last, kind="stable")
        first, sizes, states = first[order], (last - first)[order], states[order]
        counts, by_size = np.zeros(len(order), np.int64), -sizes
        for at in range(int(sizes[0]) if len(sizes) else 0):
            active = int(np.searchsorted(by_size, -at, "left"))
            keys = states[:active] * 256 + data[first[:active] + at]
            slots, there = self.table.find(keys)
            if (there < 0).any():
                for key in np.unique(keys[there < 0]).tolist():
                    self.transition(key >> 8, key & 255)
                slots, _ = self.table.find(keys)
            step = self.table.values[slots]
            states[:active] = step >> _SHIFT
            counts[:active] += (step & (2 * _ZERO - 1)) - _ZERO
        back = np.argsort(order)
        return states[back], counts[back]

    def heads(self, data: np.ndarray, first: np.ndarray, body: np.ndarray, last: np.ndarray, opening: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each chunk before its body, given the states in which bodies end.

        A chunk's map sends a state at its beginning to the state at its end and the tokens
        between. All chunks work out theirs at once, for the state that the chunk before is likely to end in.
        Maps that fit together compose, and the scan over a text is their running sum.
        Where two don't fit, the later chunk works out its map for the state that is needed.
        """
        whole = np.flatnonzero((body == last) & ~opening)  # no new piece surely begins here
        end[whole], _ = self.run(data, first[whole], last[whole], np.zeros(len(whole), np.int64))
        entry, tokens = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        now = np.flatnonzero(~opening)
        entry[now] = end[now - 1]
        text, turn = np.cumsum(opening), 0
        while len(now):
            after, tokens[now] = self.run(data, first[now], body[now], entry[now])
            end[now] = np.where(body[now] == last[now], after, end[now])
            now = np.flatnonzero(~opening & (entry != np.roll(end, 1)))
            if turn:  # what follows a misfit is a guess again, so only the first one of a text is sure to help
                now = now[np.unique(text[now], return_index=True)[1]]
            entry[now], turn = end[now - 1], turn + 1
        return tokens

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text."""
        if len(self.states) > MOST_STATES:
            self.clear()
        # Special strings are one token each and end the text before them.
        found = [m.span() for m in re.finditer(b"|".join(map(re.escape, self.special)), data.tobytes())] if self.special else []
        found = [(a, b) for a, b in found if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        special = np.array(found, np.int64).reshape(-1, 2)
        begins = np.unique(np.concatenate([offsets[:-1], special[:, 1]]))
        ends = np.unique(np.concatenate([offsets[1:], special[:, 0]]))
        begins = begins[begins < len(data)]
        ends = ends[np.searchsorted(ends, begins, "right")]
        begins, ends = begins[~np.isin(begins, special[:, 0])], ends[~np.isin(begins, special[:, 0])]

        # Chunks, and within each the place where a new piece begins whatever came before.
        chunks = -(-(ends - begins) // CHUNK_BYTES)
        owner = np.repeat(np.arange(len(begins)), chunks)
        first = begins[owner] + CHUNK_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks))
        last = np.minimum(first + CHUNK_BYTES, ends[owner])
        blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        sure = np.flatnonzero(blank[1:] & ~blank[:-1] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1
        body = np.append(sure, len(data))[np.searchsorted(sure, first)]
        opening = first == begins[owner]
        body = np.where(opening, first, np.minimum(body, last))

        end, tokens = self.run(data, body, last, np.zeros(len(first), np.int64))
        tokens += self.heads(data, first, body, last, opening, end)
        total = np.zeros(len(offsets) - 1, np.int64)
        np.add.at(total, np.searchsorted(offsets, first, "right") - 1, tokens)
        np.add.at(total, np.searchsorted(offsets, special[:, 0], "right") - 1, 1)
        return total


_TRANSDUCERS: dict[str, Transducer] = {}


def transducer(spec: str) -> Transducer:
    """The worker's transducer for a tokenizer; it keeps what it learned between tasks."""
    if spec not in _TRANSDUCERS:
        _TRANSDUCERS.clear()
        _TRANSDUCERS[spec] = Transducer(spec)
    return _TRANSDUCERS[spec]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text to every row.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, read where this is called and
    sent to the tasks (a few MB at most). Begin and end tokens are not counted; a special
    string within a text is one token. Null and empty texts have none. Columns of the same
    names are replaced; rows are neither dropped nor joined.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens")]
    rest = docs.select(*[f"`{c}`" for c in kept])
    schema = StructType([*rest.schema.fields, StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    at = kept.index(text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(spec.value)
        for batch in batches:
            for first, last in text_groups(batch.column(at)):
                rows = batch.slice(first, last - first)
                data, offsets = text_bytes(rows.column(at))
                columns = [*rows.columns, pa.array(np.diff(offsets)), pa.array(machine.count(data, offsets))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_bytes", "n_tokens"])

    return rest.mapInArrow(counted, schema)
