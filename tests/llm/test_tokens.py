import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelhouse.llm.packing import best_two_fit, pack_documents
from reelhouse.llm.token_encoder import TextEncoder, tokenizer_json
from reelhouse.llm.token_files import open_sequences, read_token_files, write_token_files
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents


def library_ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    encoder, plain = TextEncoder(tokenizer_json(name)), library_ids(name)
    for text in ODD_TEXTS + ["A sentence, with words. And\nlines,, of text.", "ascii é́ end."]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_remembered_without_their_marks(name):
    encoder, plain = TextEncoder(tokenizer_json(name)), library_ids(name)
    # Made up for the test: every kind of neighbour that a word, a mark or a line break may have.
    for text in ["the word. A word, (word) word;\nword", "x.'s don't, 'tis a.'", "a\n\nb.\n", "\nline\n12 $5 a1.b2 .,", "e\u0301. e.\u0301 \u00bd, ñandú:Ω", "a\r\nb\t.c \nd"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), text
    encoder = TextEncoder(tokenizer_json(name))
    encoder.encode("a word. a word, a word;\nword")
    (known,) = [cache for cache in vars(encoder).values() if isinstance(cache, dict)]
    assert " word" in known and not any("word" in piece and piece.strip() != "word" for piece in known)


def test_pieces_of_odd_texts_fill_sequences(spark):
    docs, encode = odd_documents(spark), library_ids("byte_bpe_50k.json")
    pieces = pack_documents(docs, capacity=64, with_ids=True).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 and 0 < p.length <= 64
        assert p.piece == 0 or p.length == 64
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for row in docs.where("doc_id is null or doc_id != 39").collect():
        parts = sorted(found[row.doc_id])
        ids = [i for _, _, part in parts for i in part]
        assert ids == encode(row.text) + [2]
        assert [start for _, start, _ in parts] == [sum(len(x) for _, _, x in parts[:k]) for k in range(len(parts))]
    total = sum(p.length for p in pieces)
    assert len(sequences) <= -(-total // 64) + 1
    assert pack_documents(no_documents(spark)).collect() == []


def test_layouts_use_every_piece_once():
    counts = {int(k): int(v) for k, v in zip(*np.unique(np.random.default_rng(1).integers(1, 101, 5000), return_counts=True))}
    layouts = best_two_fit(counts, 100)
    used = defaultdict(int)
    for times, lengths in layouts:
        assert times > 0 and sum(lengths) <= 100
        for length in lengths:
            used[length] += times
    assert used == counts
    total = sum(k * v for k, v in counts.items())
    assert sum(times for times, _ in layouts) <= 1.01 * total / 100 + 1


def test_shortest_gives_way_to_a_tighter_pair():
    assert sorted(best_two_fit({60: 1, 30: 1, 25: 1, 15: 1}, 100)) == [(1, [30]), (1, [60, 25, 15])]


def test_token_files_round_trip(spark, tmp_path):
    docs, encode = odd_documents(spark), library_ids("word_bpe_49k.json")
    files = write_token_files(docs, f"file://{tmp_path}/ids", sequence=16)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    texts = {r.doc_id: r.text for r in docs.collect()}
    start = 0
    for row in rows:
        ids = encode(texts[row.doc_id]) + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = min(files.collect(), key=lambda f: f.part)
    table = open_sequences(first.file.removeprefix("file://"))
    assert all(len(ids) == 16 for ids in table.column("ids").to_pylist())
    assert sum(m > 0 for mask in table.column("mask").to_pylist() for m in mask) == first.tokens
    assert read_token_files(write_token_files(no_documents(spark), f"file://{tmp_path}/none")).collect() == []
