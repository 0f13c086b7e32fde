"""Encoding and token counts against the tokenizer libraries, on odd texts too."""

import base64
import os
import random
import sys
import tracemalloc

import pytest
import tiktoken
from tokenizers import Tokenizer

from privlayers.llm.byte_pairs import SPLIT_PATTERN, ByteBpe, PerfectHash, decode_documents, encode_documents, read_ranks
from privlayers.llm.token_counts import TokenCounter, composed, count_tokens, read_merges

PIECES = ["'", "s", "re", "ll", "'ve", "'l", "'r", " ", "  ", "\n", "\t", "a", "Z", "é", "1", "½", "!", "<|endoftext|>", "　", "\x85", "漢", "👍", "the"]
RANDOM = random.Random(7)
TEXTS = [None, "", " ", "x" * 3000, " \n" * 500, "the end<|endoftext|>", *["".join(RANDOM.choices(PIECES, k=RANDOM.randint(0, 40))) for _ in range(400)]]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_tokens_match_and_decode(spark, docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = read_ranks(spark, path)
    got = {r.doc_id: r for r in encode_documents(docs, tokens, with_decoded=True).collect()}
    assert {i: r.tokens for i, r in got.items()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    again = decode_documents(encode_documents(docs, tokens), tokens).collect()
    assert all(bytes(r.decoded) == bytes(got[r.doc_id].decoded) == (TEXTS[r.doc_id] or "").encode() for r in again)


def test_perfect_hash_gives_every_key_a_place_of_its_own():
    keys = tuple(b"%d" % i for i in range(5000))
    table = PerfectHash(keys)
    assert sorted(table.place) == list(range(5000))
    assert [table.find(k) for k in keys] == list(range(5000)) and table.find(b"none") == -1


@pytest.mark.parametrize("chunk_chars", [7, 65_536])
def test_counts_match_with_and_without_chunks(spark, docs, chunk_chars):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, *read_merges(spark, path), chunk_chars=chunk_chars).collect()}
    plain = [t or "" for t in TEXTS]
    encoded = library.encode_batch(plain, add_special_tokens=False)
    assert got == {i: (len(t.encode()), len(e.ids)) for i, (t, e) in enumerate(zip(plain, encoded))}


def test_long_texts_without_an_id_or_with_the_same_one_are_counted_apart(spark):
    rows = [(i, "some words " * n) for i, n in ((None, 30), (None, 40), (7, 50), (7, 60), (7, 1))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    merges = read_merges(spark, tokenizer_file("byte_bpe_50k.json"))
    counts = [sorted(map(str, count_tokens(table, *merges, chunk_chars=n).collect())) for n in (100, 10_000)]
    assert counts[0] == counts[1] and len(counts[0]) == 5


def test_a_long_text_without_spaces_takes_memory_in_proportion(spark):
    counter = TokenCounter(read_merges(spark, tokenizer_file("byte_bpe_50k.json"))[0])
    text = "".join(RANDOM.choices("abcdefgh", k=400_000))
    maps = [counter.chunk_map(text[i : i + 400]) for i in range(0, len(text), 400)]
    tracemalloc.start()
    whole = composed(maps, counter.compose)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert whole == (text, 0, None) and peak < 5 * len(text)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert counter.total(whole) == len(library.encode(text, add_special_tokens=False).ids)


def test_remembered_words_take_bounded_memory():
    coder = ByteBpe(tuple(bytes([b]) for b in range(256)))
    letters = str.maketrans("0123456789", "abcdefghij")
    coder.encode(" ".join(map(str, range(450_000))).translate(letters))
    assert sys.getsizeof(coder.seen) + sys.getsizeof(coder.old) < 16 << 20
