"""Token counts without making tokens: a byte-pair tokenizer compiled to a finite-state transducer.

Byte-pair encoding of a text's beginning ends in one certain token, and that
follows from the tokens that end within reach before it.  So a state is what
may still matter: the places where a longer token may begin, the token that
ends at each, and how many tokens there are up to it, counted from the present.
Reading a symbol leads to the next state and emits by how much the count grows.
States are built when first reached, and shared by all words that lead there.

White space leads back to the first state from everywhere.  A chunk between
white space therefore maps every state to the same one and adds a fixed number,
and chunk maps compose by adding: one prefix sum over a batch counts all texts.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from groundseg.llm.rows import kept, with_columns
from groundseg.llm.words import WHITE_SPACE, WordMemo, row_slices, run_sums, utf8


@cache
def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _State:
    __slots__ = ("ends", "live", "steps")

    def __init__(self, live: tuple):
        self.live = live  # (symbols since a place, token that ends there, count there less the present count)
        self.steps: dict[str, tuple[_State, int]] = {}
        self.ends: dict[str, int] = {}


class Transducer:
    """Counts the tokens of single chunks; ``source`` is the text of a tokenizer file.

    Supported are byte-level byte-pair vocabularies that mark word ends and
    whose splitter drops white space; any other file raises ValueError.
    """

    def __init__(self, source: str, most_states: int = 200_000):
        spec = json.loads(source)
        model, split = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or split.get("type") != "Split" or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a byte-level byte-pair tokenizer with word ends")
        self.end = model["end_of_word_suffix"]
        self.plain = Tokenizer.from_str(source).normalizer.normalize_str
        self.words = regex.compile(split["pattern"]["Regex"])
        names = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(names)) if names else None
        self.rank = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.tokens = set(model["vocab"])
        self.beginnings = {t[:i] for t in self.tokens for i in range(1, len(t.removesuffix(self.end)))}
        self.most_states = most_states
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.first = self._state((("", "", 0),))

    def _state(self, live: tuple) -> _State:
        return self.states.get(live) or self.states.setdefault(live, _State(live))

    def _symbols(self, token: str) -> list[str]:
        plain = token.removesuffix(self.end)
        return [*plain[:-1], plain[-1] + token[len(plain) :]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the text of two tokens is encoded as just these two."""
        if not left:
            parts = self._symbols(right)
        elif (left, right) in self.pairs:
            return self.pairs[left, right]
        else:
            parts = self._symbols(left) + self._symbols(right)
        while len(parts) > 1:
            rank, at = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts[:-1], parts[1:], strict=True)))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        apart = parts == ([left, right] if left else [right])
        if left:
            self.pairs[left, right] = apart
        return apart

    def _last_token(self, state: _State, symbol: str) -> tuple[str, int]:
        """The token that ends with ``symbol``, and by how much the count has grown."""
        for since, token, count in state.live:
            if since + symbol in self.tokens and self._stay_apart(token, since + symbol):
                return since + symbol, count + 1
        raise ValueError(f"the vocabulary lacks {symbol!r}")

    def _step(self, state: _State, symbol: str) -> tuple[_State, int]:
        token, grown = self._last_token(state, symbol)
        live = tuple((s + symbol, t, c - grown) for s, t, c in state.live if s + symbol in self.beginnings)
        found = state.steps[symbol] = self._state((*live, ("", token, 0))), grown
        return found

    def _word(self, word: str) -> int:
        """Tokens of one word, given as byte letters."""
        state, count = self.first, 0
        for symbol in word[:-1]:
            state, grown = state.steps.get(symbol) or self._step(state, symbol)
            count += grown
        last = word[-1]
        if last not in state.ends:
            state.ends[last] = self._last_token(state, last + self.end)[1]
        return count + state.ends[last]

    def count(self, chunk: str) -> int:
        """Tokens of a chunk without white space, as the tokenizer library gives them."""
        if len(self.states) > self.most_states:
            self._reset()
        if self.special and self.special.search(chunk):
            parts = self.special.split(chunk)
            return len(parts) - 1 + sum(self.count(p) for p in parts if p)
        if chunk.isascii() and chunk.isprintable():
            return sum(map(self._word, self.words.findall(chunk.lower())))
        # The library's own tables of letters: Python's can be of another Unicode version.
        letters = byte_letters()
        return sum(self._word("".join([letters[b] for b in w.encode()])) for w in self.words.findall(self.plain(chunk)))


def _word_counts(tokenizer: str) -> WordMemo:
    """Token counts of chunks."""
    count = Transducer(tokenizer).count
    return WordMemo(lambda words: [[count(w)] for w in words])


def token_counts(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text; both are 0 for a null or empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(text: pa.Array) -> list:
        memo = kept(_word_counts, sent.value)
        data, bounds = utf8(text)
        totals = [np.zeros(0, np.int64)]
        for lo, hi in row_slices(bounds):
            starts, _, at = memo.look_up(data, bounds[lo : hi + 1], WHITE_SPACE)
            totals.append(run_sums(memo.values[starts], at))
        return [np.diff(bounds), np.concatenate(totals)]

    return with_columns(docs, "n_bytes long, n_tokens long", compute, keep=keep)
