"""Token counts by a tokenizer compiled, as it is used, into a finite-state transducer.

A state knows what the rest of the text needs to know of the text so far. A
transition reads a character and says by how much it changes the number of tokens,
so counting builds no tokens. The transitions of a whole word are composed when it
first occurs, and looked up in one step from then on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers.storage import stored


# Longer texts are cut into chunks of so many characters, which tasks share.
CHUNK_CHARS = 65_536
# Transitions that a Python worker keeps; beyond it, it compiles anew.
MAX_TRANSITIONS = 500_000
# Words whose composed transitions it keeps, and the length of those worth keeping.
MAX_WORDS, WORD_CHARS = 500_000, 64
# Neighbouring chunks whose state maps one task composes.
COMPOSED = 64
# Tokens tried to find out whether a place in a window is still of use.
TRIED = 3

# Kinds of pre-token, and what may still become one of the endings 're, 've and 'll.
LETTERS, NUMBERS, OTHERS, QUOTE, ENDING, SPACES, NOTHING = range(7)
LETTER, NUMBER, SPACE = (regex.compile(p).match for p in (r"\p{L}", r"\p{N}", r"\s"))


def _kind(char: str) -> int:
    if LETTER(char):
        return LETTERS
    if NUMBER(char):
        return NUMBERS
    return SPACES if SPACE(char) else OTHERS


class PairMerges:
    """Byte-level merges, as a transducer over the bytes of one pre-token.

    A window is a tuple of (start of a token, last token before it, tokens up to it
    less tokens now), for every place from which the bytes since may begin a token.
    The last place is the present one.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        # Rank at which a token is made, and its two parts; bytes are there from the start.
        self.made = {bytes([b]): -1 for b in range(256)} | {a + b: i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.longer: dict[bytes, list[bytes]] = {}
        for token in self.made:
            for n in range(len(token)):
                self.longer.setdefault(token[:n], []).append(token)
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.steps: dict[tuple, tuple[tuple, int]] = {}
        self.windows: dict[tuple, tuple] = {}

    empty = ((b"", b"", 0),)

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of ``data``; used on tokens, to compile."""
        parts = [bytes([b]) for b in data]
        while len(parts) > 1:
            pairs = [(self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts, parts[1:]))]
            rank, i = min(pairs)
            if rank == len(self.rank):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can follow ``left`` in an encoded text."""
        found = self.apart.get((left, right))
        if found is None:
            found = self._never_merge(left, right) if left else self.merge(right) == [right]
            self.apart[left, right] = found
        return found

    def _never_merge(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses from ``left`` to ``right`` while both are built.

        Goes back in time: the token made last is taken apart, and the parts that touch
        are looked at. They would have merged if their rank came before the merges that
        ended them; of equal ranks, the one further left comes first."""
        never = len(self.rank)
        left_ends = right_ends = never
        while True:
            rank = self.rank.get((left, right), never)
            if rank < left_ends and rank <= right_ends and rank < never:
                return False
            left_made, right_made = self.made[left], self.made[right]
            if left_made > right_made:
                left, left_ends = self.parts[left][1], left_made
            elif right_made >= 0:
                right, right_ends = self.parts[right][0], right_made
            else:
                return True

    def _open(self, left: bytes, start: bytes) -> bool:
        """Whether a longer token that begins with ``start`` may follow ``left``. Only a
        few are tried: a place kept in vain makes more states, not other counts."""
        longer = self.longer.get(start, ())
        return len(longer) > TRIED or any(self._stay_apart(left, token) for token in longer)

    def step(self, window: tuple, byte: bytes) -> tuple[tuple, int]:
        """Window after ``byte``, and the change in the number of tokens.

        The last token of a text is the one that can follow the last token of what is
        before it; exactly one can."""
        found = self.steps.get((window, byte))
        if found is None:
            grown = [(start + byte, last, n) for start, last, n in window]
            token, more = next(
                (start, n + 1) for start, last, n in grown if start in self.made and self._stay_apart(last, start)
            )
            after = tuple([(start, last, n - more) for start, last, n in grown if self._open(last, start)])
            after += ((b"", token, 0),)
            after = self.windows.setdefault(after, after)
            found = self.steps[window, byte] = after, more
        return found

    def read(self, window: tuple, char: str) -> tuple[tuple, int]:
        """``step`` over the bytes of ``char``."""
        change = 0
        for b in char.encode("utf-8"):
            window, more = self.step(window, bytes([b]))
            change += more
        return window, change


class State(dict):
    """A state: character -> (next state, change in the number of tokens)."""

    __slots__ = ("compile", "key")

    def __init__(self, compile_: Callable, key: tuple):
        self.compile, self.key = compile_, key

    def __missing__(self, char: str) -> tuple[State, int]:
        found = self[char] = self.compile(self.key, char)
        return found


class WordCounts(dict):
    """A word with the white space before it -> its number of tokens."""

    def __init__(self, read: Callable[[str], int]):
        self.read = read

    def __missing__(self, word: str) -> int:
        n = self.read(word)
        if len(word) <= WORD_CHARS:
            self[word] = n
        return n


class TokenCounter:
    """Counts tokens; splits text like the usual byte-level pattern: endings such as
    's, an optional space with letters, numbers or other signs, and white space,
    whose last character goes to what follows."""

    def __init__(self, merges: list[tuple[bytes, bytes]], specials: tuple[str, ...] = ()):
        self.pairs = PairMerges(merges)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.words = WordCounts(self._read)
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.made = 0
        self.pairs.steps.clear()
        self.pairs.windows.clear()
        self.pairs.apart.clear()
        self.start = self._state(NOTHING, PairMerges.empty)

    def _state(self, kind: int, window: tuple, extra: tuple | str = "") -> State:
        key = (kind, window, extra)
        return self.states.get(key) or self.states.setdefault(key, State(self._compile, key))

    def _begin(self, char: str) -> tuple[State, int]:
        """A new pre-token that starts with ``char``."""
        window, n = self.pairs.read(PairMerges.empty, char)
        kind = _kind(char)
        if kind == SPACES:
            return self._state(SPACES, window, (char, PairMerges.empty, -n)), n
        return self._state(QUOTE if char == "'" else kind, window), n

    def _compile(self, key: tuple, char: str) -> tuple[State, int]:
        self.made += 1
        kind, window, extra = key
        new = _kind(char)
        if kind == SPACES:
            # So far the run counts as one pre-token, as at the end of a text. ``extra``:
            # its last character, the window before that, and the change if it leaves.
            last, before, less = extra
            if new == SPACES:
                after, n = self.pairs.read(window, char)
                return self._state(SPACES, after, (char, window, -n)), n
            if last != " ":
                alone = self.pairs.read(PairMerges.empty, last)[1]
                state, n = self._begin(char)
                return state, less + alone + n
            window, n = self.pairs.read(PairMerges.empty, " ")
            after, more = self.pairs.read(window, char)
            return self._state(new, after), less + n + more
        if kind == QUOTE and char in "stmdrvl":
            if char in "stmd":
                return self.start, self.pairs.read(window, char)[1]
            state, n = self._begin(char)
            return self._state(ENDING, state.key[1], char), n
        if kind == ENDING:
            if char == ("l" if extra == "l" else "e"):
                # The quote and the letter counted as a token each; they are one ending.
                whole, n = PairMerges.empty, 0
                for c in "'" + extra + char:
                    whole, more = self.pairs.read(whole, c)
                    n += more
                return self.start, n - 2
            kind = LETTERS
        if kind == QUOTE:
            kind = OTHERS
        if kind == new:
            after, n = self.pairs.read(window, char)
            return self._state(kind, after), n
        return self._begin(char)

    def _read(self, text: str) -> int:
        """Number of tokens of ``text``, one transition per character."""
        if self.made > MAX_TRANSITIONS:
            self._restart()
        state, n = self.start, 0
        for char in text:
            state, more = state[char]
            n += more
        return n

    def run(self, text: str) -> int:
        """Number of tokens of ``text`` without special tokens.

        Where white space follows another character, every state leads to the same one, so
        the words between such places count by themselves."""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        return sum(map(self.words.__getitem__, WORDS(text)))

    def count(self, text: str) -> int:
        """Number of tokens of ``text``; a special token's string counts as that token."""
        if self.specials is None:
            return self.run(text)
        parts = self.specials.split(text)
        return sum(map(self.run, parts)) + len(parts) - 1

    # As words count by themselves, a chunk's map from states to states and counts is: the text before its first
    # such place, whose count depends on the state before; the tokens between its first
    # and last; and the text from the last on, which leads to the state after. A chunk
    # without such a place is all head, and ``rest`` is None.

    def chunk_map(self, chunk: str) -> tuple[str, int, str | None]:
        places = [m.start() + 1 for m in SETTLED(chunk)]
        if not places:
            return chunk, 0, None
        first, last = places[0], places[-1]
        return chunk[:first], self.run(chunk[first:last]), chunk[last:]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int, str | None]:
        """The map of two neighbouring chunks, ``a`` before ``b``."""
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.run(a[2] + b[0]) + b[1], b[2]

    def total(self, whole: tuple[str, int, str | None]) -> int:
        """Tokens of a text from the map of all of it."""
        head, n, rest = whole
        return self.run(head) + n + self.run(rest or "")


SETTLED = regex.compile(r"\S(?=\s)").finditer
# The same white space, spelt out for the faster standard library.
BLANK = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+").findall


def composed(items: list, compose: Callable):
    """The composition of all ``items`` in order, by rounds that compose neighbours: the
    up-sweep of a parallel prefix scan."""
    while len(items) > 1:
        pairs = [compose(a, b) for a, b in zip(items[::2], items[1::2])]
        items = pairs + items[len(pairs) * 2 :]
    return items[0]


def read_merges(spark: SparkSession, path: str) -> tuple[tuple[tuple[bytes, bytes], ...], tuple[str, ...]]:
    """Merges in order and special tokens of a byte-level BPE tokenizer's JSON file."""
    model = json.loads("\n".join(r.value for r in spark.read.text(path, wholetext=True).collect()))
    # The file writes bytes as characters: printable Latin-1 as themselves, the others
    # from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    merges = tuple((bytes(byte_of[c] for c in a), bytes(byte_of[c] for c in b)) for a, b in pairs)
    return merges, tuple(t["content"] for t in model["added_tokens"])


@lru_cache(maxsize=1)
def _counter(merges: tuple, specials: tuple[str, ...]) -> TokenCounter:
    """The counter for ``merges``; a Python worker builds it once and goes on compiling it."""
    return TokenCounter(merges, specials)


def count_tokens(
    docs: DataFrame,
    merges: tuple[tuple[bytes, bytes], ...],
    specials: tuple[str, ...] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``merges`` and ``specials`` come from ``read_merges``. A special token's string in
    a text counts as one token. Null texts count as empty. Texts over ``chunk_chars``
    are cut into chunks that are spread over tasks; the chunks' state maps then compose
    to the text's count. Rows without an id, or that repeat one, each have their own count.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((merges, specials))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = texts.schema["id"].dataType.simpleString()
    is_long = F.length("text") > chunk_chars

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(*shared.value)
        for batch in batches:
            n_tokens = pd.Series([counter.count(t) for t in batch.pop("text")], dtype="int64")
            yield batch.assign(n_tokens=n_tokens)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Special tokens split a text into parts of their own.
        counter = _counter(*shared.value)
        for batch in batches:
            for row, key, text, n_bytes in zip(batch["row"], batch["id"], batch["text"], batch["n_bytes"]):
                parts = counter.specials.split(text) if counter.specials else [text]
                rows = [
                    (row, key, n_bytes, len(parts) - 1, p, i, part[i : i + chunk_chars])
                    for p, part in enumerate(parts)
                    for i in range(0, max(len(part), 1), chunk_chars)
                ]
                yield pd.DataFrame(rows, columns=["row", "id", "n_bytes", "specials", "part", "at", "chunk"])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(*shared.value)
        for batch in batches:
            maps = [counter.chunk_map(c) for c in batch.pop("chunk")]
            yield batch.assign(**{n: [m[i] for m in maps] for i, n in enumerate(("head", "inner", "rest"))})

    def part_map(part: pd.DataFrame) -> tuple[str, int, str | None]:
        part = part.sort_values("at")
        rests = [None if pd.isna(r) else r for r in part["rest"]]
        return composed(list(zip(part["head"], map(int, part["inner"]), rests)), _counter(*shared.value).compose)

    def compose(group: pd.DataFrame) -> pd.DataFrame:
        """Neighbouring chunks as one."""
        head, inner, rest = part_map(group)
        return group.nsmallest(1, "at").assign(head=head, inner=inner, rest=rest)

    def total(group: pd.DataFrame) -> pd.DataFrame:
        counter, n = _counter(*shared.value), int(group["specials"].iloc[0])
        n += sum(counter.total(part_map(part)) for _, part in group.groupby("part"))
        return group.iloc[:1][["id", "n_bytes"]].assign(n_tokens=n)

    short = texts.where(~is_long).mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long")
    place = f"row long, id {kind}, n_bytes long, specials int, part int, at int"
    # Stored, so that a task that runs again finds the same row numbers.
    whole = stored(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    chunks = whole.mapInPandas(cut, f"{place}, chunk string").repartition("row", "part", "at")
    mapped = f"{place}, head string, inner long, rest string"
    maps = chunks.mapInPandas(summarise, mapped)
    near = F.floor(F.col("at") / (COMPOSED * chunk_chars))
    maps = maps.groupBy("row", "part", near).applyInPandas(compose, mapped)
    # A group has a short row for every ``COMPOSED`` chunks of one text.
    long = maps.groupBy("row").applyInPandas(total, f"id {kind}, n_bytes long, n_tokens long")
    return short.union(long).select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
