"""Packing, fill-in-the-middle texts and token alignment against plain versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketry.llm import fill_middle, packing, token_alignment
from ticketry.llm.token_counts import byte_symbols

PARTS = ["a", "b", " ", "  ", "\n", "don't", "é", "ab", " the", "\x1c", "　", "1", "!", "\t", "日本", "🙂", "<|endoftext|>", "</s>", "<0x41>", "ing", "\r\n", "\xa0"]


def made_up_texts(n):
    draw = random.Random(9)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 15))) for _ in range(n)]


@pytest.mark.parametrize("length, chunk", [(8, 16), (8, 1 << 18), (4096, 4096), (100, 64)])
def test_packed_sequences_hold_every_id_once(monkeypatch, odd_docs, vocabulary, length, chunk):
    monkeypatch.setattr(packing, "CHUNK_IDS", chunk)
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    sequences = packing.pack(odd_docs.repartition(5), path, end_id=2, length=length).collect()
    assert sorted(s.sequence_id for s in sequences) == list(range(len(sequences)))
    sizes = [len(s.ids) // 4 for s in sorted(sequences, key=lambda s: s.sequence_id)]
    full = sum(sizes) // length
    assert sizes[:full] == [length] * full and all(n.bit_count() == 1 for n in sizes[full:])
    found = {}
    for sequence in sequences:
        at = 0
        for piece in sequence.pieces:
            assert piece.offset == at
            ids = np.frombuffer(sequence.ids, "<u4")[at:at + piece.length].tolist()
            found.setdefault(piece.doc_id, []).append((piece.start, ids, piece.doc_tokens))
            at += piece.length
        assert at == len(sequence.ids) // 4
    for row in odd_docs.distinct().collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        times = odd_docs.where(F.col("doc_id") == row.doc_id).count()
        by_place = Counter((start + n, i) for start, ids, _ in found[row.doc_id] for n, i in enumerate(ids))
        assert by_place == {(n, i): times for n, i in enumerate(expected)}
        assert {total for *_, total in found[row.doc_id]} == {len(expected)}


def test_written_ids_are_read_in_small_groups(spark, vocabulary, tmp_path):
    """Spark holds a row group in memory, so one must not grow with what a task wrote."""
    long_text = " ".join(str(n * 7919 % 100_003) for n in range(200_000))
    docs = spark.range(12).select(F.col("id").alias("doc_id"), F.lit(long_text).alias("text")).coalesce(1)
    packing.write_ids(docs, vocabulary("word_bpe_49k.json"), 2, str(tmp_path / "ids"))
    (file,) = (tmp_path / "ids").glob("*.parquet")
    written = pq.ParquetFile(file).metadata
    assert max(written.row_group(n).num_rows for n in range(written.num_row_groups)) < written.num_rows / 2


def test_pieces_carry_their_own_ids(odd_docs, no_docs, vocabulary):
    sequences = packing.pack(odd_docs, vocabulary("word_bpe_49k.json"), end_id=2, length=16)
    pieces = packing.pieces_of(sequences).collect()
    assert all(len(p.ids) == 4 * p.length for p in pieces)
    joined = b"".join(p.ids for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)))
    assert joined == b"".join(s.ids for s in sorted(sequences.collect(), key=lambda s: s.sequence_id))
    assert packing.pack(no_docs, vocabulary("word_bpe_49k.json"), 2).count() == 0


def plain_fill_in_middle(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * n:8 * n + 8], 16) for n in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_a_plain_version(spark, odd_docs, no_docs):
    draw = random.Random(2)
    passage = "".join(draw.choices(["word", " ", "x1", "é", ". ", "\n"], k=3000))
    texts = [*made_up_texts(150), passage, "new start " + passage + " and end", "a" * 10_000, "ab <P> c", "0" * 9000 + "q", passage[500:9000] + "<"]
    docs = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "doc_id long, text string, _made string")
    rows = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored(F.col("fim_text"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.fim_text) == plain_fill_in_middle(row.doc_id, row.text)
        assert row.back == row.text and row["_made"] == "kept"
    odd = fill_middle.fill_in_middle(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("text is null and fim_text = '' and form = 'plain' and n_units = 0").count() == 1
    assert fill_middle.fill_in_middle(no_docs).count() == 0


def test_chunks_depend_on_content_alone():
    draw = random.Random(7)
    passage = "".join(draw.choices("abcdefgh ijk", k=20_000))
    alone, inside = fill_middle.chunks_of(passage), fill_middle.chunks_of("other words first. " + passage)
    assert "".join(alone) == passage and len(set(alone) & set(inside)) > 0.9 * len(alone)
    assert max(map(len, fill_middle.chunks_of("z" * 50_000))) <= fill_middle.LONGEST


def plain_alignment(texts, byte_level, pieces):
    """Every token with its bytes, groups by a walk over both, and links by comparing all ranges."""
    symbols = byte_symbols()
    aligned = {}
    for key, text in texts.items():
        a = [(i, bytes(symbols[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids]
        b = []
        for i in pieces.encode(text or ""):
            piece = pieces.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()))
        if not text or not (b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode()):
            aligned[key] = None
            continue
        spans = [[], []]
        for tokens, out in zip((a, b), spans):
            at = 0
            for i, data in tokens:
                out.append((at, at + len(data), i))
                at += len(data)
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *ends], ends)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        aligned[key] = len(a), len(b), groups, links
    return aligned


def test_words_are_aligned_the_same_after_forgetting(vocabulary):
    aligner = token_alignment.WordAligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    texts = made_up_texts(60)
    plain = [x[:5] for text in texts for x in aligner.align([text])]
    aligner.max_words = 5
    assert [x[:5] for text in texts for x in aligner.align([text])] == plain
