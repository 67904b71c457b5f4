"""Token ids and counts against the public tokenizer libraries."""

import base64
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ticketry.llm import merge_replay, token_counts, token_files
from ticketry.llm.words import PIECE, WordTable, spaced_words

PARTS = ["a", "b", " ", "  ", "\n", "'s", "'ll", "'l", "é", "ab", "the", "\x1c", "　", "1", "!", "==", "\t", "日本", "🙂", "<|endoftext|>", "<|endof", "ing", "\r\n"]


def made_up_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 15))) for _ in range(n)]


def test_spaced_words_join_to_the_text_and_never_cut_a_piece():
    for text in made_up_texts(500):
        words = spaced_words(text)
        assert "".join(words) == text
        assert [p for w in words for p in PIECE.findall(w)] == PIECE.findall(text)


def test_merge_replay_equals_tiktoken(odd_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in open(path, "rb"))}
    plain = tiktoken.Encoding("test", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    replay = merge_replay.MergeReplay(path)
    texts = made_up_texts(1000)
    for text, ids in zip(texts, replay.encode(texts)):
        assert ids.tolist() == plain.encode_ordinary(text)
    rows = merge_replay.decode(merge_replay.encode(odd_docs, path), path).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_prefix_counts_equal_the_library_at_every_prefix(odd_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = made_up_texts(200)
    for text, found in zip(texts, token_counts.PrefixCounter(path).prefixes(texts)):
        assert found.tolist() == [count(text[:n + 1]) for n in range(len(text))]
    for row in token_counts.with_token_counts(odd_docs, path, budget=10).collect():
        text = row.text or ""
        assert row.n_tokens == count(text) and row.over_limit == (count(text) > 10)
        assert count(text[:row.fitting_chars]) <= 10
        assert row.fitting_chars == len(text) or count(text[:row.fitting_chars + 1]) > 10


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
def test_packed_blocks_round_trip(size):
    draw = np.random.default_rng(size)
    ids = np.where(draw.random(size) < 0.05, draw.integers(0, 2**32 - 1, size), draw.integers(1000, 1100, size)).astype(np.uint32)
    chunk = token_files.pack(ids)
    assert token_files.unpack(chunk).tolist() == ids.tolist()
    assert token_files.unpack(chunk, 1, 2).tolist() == ids[128:256].tolist()
    if size == 5000:
        assert len(chunk) < 4 * size / 2


def test_token_files_hold_all_documents_in_order(odd_docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = sorted(token_files.packed_corpus(odd_docs.repartition(5), path, end_id=2).collect(), key=lambda r: (r.start, r.doc_id))
    start = 0
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in odd_docs.collect())
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += row.n_tokens


def test_empty_tables(no_docs, vocabulary):
    assert token_files.packed_corpus(no_docs, vocabulary("word_bpe_49k.json"), 2).count() == 0
    assert merge_replay.encode(no_docs, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.with_token_counts(no_docs, vocabulary("byte_bpe_50k.json"), 5).count() == 0


def test_word_table_gives_the_same_values_after_forgetting():
    table = WordTable(lambda words: [(np.array([len(w) for w in words]), np.ones(len(words), np.int64))], max_words=4)
    for texts in (["a", "bb", "a", "ccc"], ["dddd", "eeeee", "a"], ["bb", "a", "ffffff"], ["a", "ccc"], []):
        assert table.values(table.codes([texts])[0]).tolist() == [len(w) for w in texts]


def test_words_ending_in_composed_letters_equal_the_library(vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["\u0130! a.", "\u0958, \ufb1d?", "\u03a3\u0391\u03a3.", "Don't! DON'T.", "$$$, 12. <|endoftext|>, x", "e\u0301. \x1c.", ""]
    for text, ids in zip(texts, token_files.WordEncoder(path).encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_reading_token_files_does_not_shuffle_ids(odd_docs, vocabulary):
    back = token_files.packed_corpus(odd_docs, vocabulary("word_bpe_49k.json"), end_id=2)
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
