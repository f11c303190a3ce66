"""Byte-pair encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens; its state is the token read last. At first every byte may
follow every byte. Each merge (a, b) -> c then adds one gadget:

* the arc b leaves the state after a, so that "a b" can no longer be read in two steps;
* c may be read wherever a may be read;
* what may follow c is what could follow b at that moment.

After all merges exactly one path spells any given word, and its arc labels are the
word's tokens. A full table would have billions of cells, so an arc is worked out from the
gadgets when it is first taken and then kept in a table (`PairAutomaton.follows`).
Encoding takes the longest token from each position and steps back to a shorter one where
the automaton has no arc. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelhouse.llm.batches import text_blocks

#: Marks the end of a word inside the automaton; no token label holds a line break.
END = "\n"
KEPT_ARCS = 300_000
#: Letters that are looked at together to find the tokens which start at a place.
OPENING = 5
KEPT_OPENINGS = 100_000
KEPT_WORDS = 500_000
#: Longer words are encoded each time and not kept.
KEPT_LENGTH = 48
#: One sign between a letter and white space is a word of its own, so far fewer runs differ once a space parts it off.
CLOSING_SIGN = r"(\pL)([,.!?:;])(\s|$)"


def byte_labels() -> list[str]:
    """The letter that stands for each byte: itself where printable, else the next free one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]


class PairAutomaton:
    """The merge gadgets and the arcs taken so far."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        #: By first letters: the lengths of the longer tokens that start so, longest first.
        longer: dict[str, set[int]] = {}
        for label in vocabulary:
            if len(label) > OPENING:
                longer.setdefault(label[:OPENING], set()).add(len(label))
        self.sized = {token: (len(label), token) for label, token in vocabulary.items()}
        self.longer = {start: sorted(found, reverse=True) for start, found in longer.items()}
        #: By next letters: (length, token) of all tokens that can be read there, longest first.
        self.openings: dict[str, list[tuple[int, int | None]]] = {}
        #: By token: when its gadget was added, and its two parts.
        self.added = dict.fromkeys(vocabulary.values(), 0)
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for step, (a, b) in enumerate(merges, 1):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.cut.setdefault((left, right), step)
            if whole not in self.parts:
                self.parts[whole], self.added[whole] = (left, right), step
        self.arcs: dict[tuple[int, int], bool] = {}

    def follows(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read right after ``state``."""
        key = state, token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._compile_arc(state, token)
        return known

    def _compile_arc(self, state: int, token: int) -> bool:
        step = len(self.cut) + 1
        while True:
            cut = self.cut.get((state, token))
            if cut is not None and cut <= step:
                return False
            made_state, made_token = self.added[state], self.added[token]
            if made_token >= made_state:
                if made_token == 0:
                    return True
                step, token = made_token, self.parts[token][0]
            else:
                step, state = made_state - 1, self.parts[state][1]

    def _open(self, letters: str) -> list[tuple[int, int | None]]:
        """Tokens that start with these letters, or that they start with; the former have to be looked up."""
        found: list[tuple[int, int | None]] = [(n, None) for n in self.longer.get(letters, ())]
        found += [self.sized[self.ids[letters[:n]]] for n in range(len(letters), 0, -1) if letters[:n] in self.ids]
        if len(self.openings) >= KEPT_OPENINGS:
            self.openings.clear()
        self.openings[letters] = found
        return found

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one pre-split word, whose last letter carries END."""
        arcs, openings, size = self.arcs, self.openings, len(word)
        tokens: list[int] = []
        starts: list[int] = []
        at, state, upto = 0, -1, size
        while at < size:
            end = 0
            letters = word[at : at + OPENING]
            for length, token in openings.get(letters) or self._open(letters):
                if at + length <= upto:
                    if token is None:
                        token = self.ids.get(word[at : at + length])
                        if token is None:
                            continue
                    open_arc = True if state < 0 else arcs.get((state, token))
                    if self.follows(state, token) if open_arc is None else open_arc:
                        end = at + length
                        break
            if end:
                tokens.append(token)
                starts.append(at)
                at, state, upto = end, token, size
            elif tokens:
                # No token fits here: take a shorter one before this place.
                upto, at = at - 1, starts.pop()
                tokens.pop()
                state = tokens[-1] if tokens else -1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return tokens


class WordCodec:
    """Encodes whole texts by a tokenizer file whose pieces are words with end marks.

    Supports files with NFC, white-space folding and lower-casing, a split pattern that
    never crosses white space, and byte letters. Ids are little-endian unsigned 32-bit
    integers. A fixed number of words is kept with their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or spec.get("decoder") or spec.get("post_processor"):
            raise ValueError("expected a BPE vocabulary with word ends and no decoder")
        mark = lambda label: label[: -len(suffix)] + END if label.endswith(suffix) else label
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = PairAutomaton({mark(k): v for k, v in model["vocab"].items()}, [(mark(a), mark(b)) for a, b in merges])
        labels = {v: k for k, v in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels.update({v: k for k, v in self.special.items()})
        self.labels = [labels.get(i, "") for i in range(max(labels) + 1)]
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.find_words = regex.compile(steps[0]["pattern"]["Regex"]).findall
        if self.find_words("ab,") != ["ab", ","]:
            raise ValueError("expected a pattern that splits letters from signs")
        if any(regex.search(CLOSING_SIGN, token) for token in self.special):
            raise ValueError("special tokens may not end in a closing sign")
        self.special_start = os.path.commonprefix(list(self.special))
        self.letters = byte_labels()
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.labels))]
        self.words: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        """The ids of a run without white space."""
        if self.special and self.special_start in run:
            ids, at = [], 0
            for m in self.find_special.finditer(run):
                ids += [self._plain(run[at : m.start()]), self.special[m[0]].to_bytes(4, "little")]
                at = m.end()
            return b"".join([*ids, self._plain(run[at:])])
        return self._plain(run)

    def _plain(self, part: str) -> bytes:
        if not part.isascii():
            part = unicodedata.normalize("NFC", part)
            # Letter by letter: a final sigma stays a plain one.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
        else:
            part = part.lower()
        if part.isalpha():
            return self._word(part)
        # Most other runs are a word and one sign.
        word, sign = part[:-1], part[-1:]
        if word.isalpha() and sign in ",.!?:;":
            return self._word(word) + self._word(sign)
        return b"".join(map(self._word, self.find_words(part)))

    def _word(self, word: str) -> bytes:
        encoded = self.words.get(word)
        if encoded is None:
            spelled = word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode()))
            encoded = b"".join([self.packed[t] for t in self._tokens(spelled)])
            if len(word) <= KEPT_LENGTH:
                if len(self.words) >= KEPT_WORDS:
                    self.words.clear()
                self.words[word] = encoded
        return encoded

    def _tokens(self, spelled: str) -> list[int]:
        return self.automaton.encode_word(spelled + END)

    def encode(self, texts: pa.StringArray, ending: bytes = b"") -> Iterator[pa.BinaryArray]:
        """The ids of whole texts, four bytes each and ``ending`` behind them, in blocks of rows; NULL texts have no ids.

        Each distinct run of a block is looked up once, and the texts are put together from these.
        """
        for block in text_blocks(texts):
            split = pc.utf8_split_whitespace(pc.replace_substring_regex(block, CLOSING_SIGN, r"\1 \2\3"))
            runs, stops = split.flatten().dictionary_encode(), split.value_lengths().to_numpy().cumsum()
            spelled = pa.array([*map(self._run, runs.dictionary.to_pylist()), ending], pa.binary())
            ids = spelled.take(pa.array(np.insert(runs.indices.to_numpy(), stops, len(spelled) - 1)))
            borders = np.frombuffer(ids.buffers()[1], np.int32)[np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])]
            yield pa.BinaryArray.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(borders), ids.buffers()[2]])

    def decode(self, encoded: bytes) -> str:
        """The labels of the ids, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, struct.unpack(f"<{len(encoded) // 4}I", encoded)))


class LibraryCodec(WordCodec):
    """The same ids, with new words spelled by the tokenizers library: less time where only the ids count."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.model = Tokenizer.from_str(definition).model

    def _tokens(self, spelled: str) -> list[int]:
        return [token.id for token in self.model.tokenize(spelled)]


@lru_cache(maxsize=2)
def codec(definition: str, kind: type[WordCodec] = WordCodec) -> WordCodec:
    """One codec per Python worker."""
    return kind(definition)


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode it again, and return digests of both.

    Returns one row per row of ``docs``: the id, ``n_tokens``, ``ids_sha256`` (ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (UTF-8). A NULL text counts
    as empty and has no tokens. Other columns are ignored, repeated rows stay.
    """
    shared = shared_definition(docs, tokenizer_path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = codec(shared.value)
        for batch in batches:
            rows = []
            for ids in (i.as_py() for block in table.encode(batch["text"]) for i in block):
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(table.decode(ids).encode()).hexdigest()))
            counts, ids_hex, text_hex = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(text_hex, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(digests, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def shared_definition(docs: DataFrame, tokenizer_path: str):
    """The tokenizer file (a few MB at most), sent to each executor once."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())
