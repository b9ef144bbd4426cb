"""Token ids, packing and shards: exact round trips on made-up and stored texts."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from alertlens.llm import tokens
from alertlens.llm.packing import BestFit, packed_sequences
from alertlens.llm.token_shards import Shard, read_token_shards, write_shard, write_token_shards
from alertlens.llm.tokens import Encoder

ODD = [None, "", " \n", "it's we'll I'M don't 'S x'", "É é é ÉÀß ﬁ ½ 12,5", "<|endoftext|> a<|startoftext|>b",
       "İstanbul ΣΑΣ 中文 字  x\x85y\x1cz", "a\x00b ‍👩‍👧 ...!?--", "w" * 3000, "a " * 5000, "́x ª²"]


def texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text) for r in rows][:400] + [(10**6 + i, t) for i, t in enumerate(ODD)]


def test_ids_equal_those_of_whole_texts(spark, data_root, tokenizer_file):
    own, whole = Encoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    assert own.by_word
    for _, text in texts(spark, data_root):
        assert own.encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_long_texts_and_words_take_no_lasting_memory(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "STRETCH", 50)
    own, whole = Encoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    draw = random.Random(3)
    word = lambda n: "".join(draw.choices("abcdé'7!", k=n))
    for text in (" ".join(word(9) for _ in range(400)), "  ".join(word(5000) for _ in range(40)), "“" + "\n".join(word(300) for _ in range(40))):
        assert own.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert max(map(len, [*own._pieces, *own._words])) <= tokens.LONGEST_REMEMBERED


def test_packing_covers_all_ids_without_gaps(spark, data_root, tokenizer_file):
    rows, own = texts(spark, data_root), Encoder(tokenizer_file)
    frame = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, offset int").repartition(2)
    packed, docs, sequences = packed_sequences(frame).collect(), defaultdict(list), defaultdict(list)
    for r in packed:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in rows:
        ids = np.append(own.encode(text), 0).astype("<u4")
        parts = sorted(docs[doc], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in parts] == \
            [(i, i * 2048, min(2048, len(ids) - i * 2048)) for i in range(-(-len(ids) // 2048))]
        assert [r.ids_crc32 for r in parts] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in parts]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 2048 + 2
    assert packed_sequences(frame.limit(0)).count() == 0


def test_best_fit_takes_the_fullest_and_closes_the_fullest():
    fit = BestFit(length=10, most_open=2)
    assert [fit.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]
    assert [fit.place(n) for n in (8, 9)] == [(2, 0), (3, 0)]  # three open: the one with 1 free closes
    assert [fit.place(n) for n in (1, 1, 4)] == [(2, 8), (2, 9), (0, 6)]


def test_shard_access_counts_and_places():
    pick = np.random.default_rng(2)
    ids = np.where(pick.random(9000) < 0.3, 7, pick.integers(0, 49000, 9000))
    shard = Shard(write_shard(np.array([5, 6]), np.array([4000, 5000]), ids, 16))
    assert (shard.tokens() == ids).all() and shard.starts.tolist() == [0, 4000, 9000]
    for place in random.Random(1).sample(range(9000), 60):
        token = int(ids[place])
        assert shard.token(place) == token
        assert shard.count(token, place) == (ids[:place] == token).sum()
        assert shard.find(token, shard.count(token, place)) == place
    assert shard.count(7) == (ids == 7).sum() and shard.find(7, shard.count(7)) is None
    assert shard.count(49_100) == 0


def test_documents_without_an_id_come_last(spark, tokenizer_file):
    rows = [(None if i % 3 == 0 else i - 20, f"made-up text {i} " * (i % 5)) for i in range(40)] + [(None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    own, place = Encoder(tokenizer_file), 0
    got = sorted(read_token_shards(write_token_shards(frame, shard_tokens=50)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(d for d, _ in rows if d is not None) + [None] * 15
    for r in got:
        assert r.start == place
        place += r.n_tokens
    sums = Counter((d, zlib.crc32(np.append(own.encode(t), 2).astype("<u4").tobytes())) for d, t in rows)
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == sums


def test_shards_give_back_each_document_in_order(spark, data_root, tokenizer_file):
    rows, own, start = texts(spark, data_root), Encoder(tokenizer_file), 0
    frame = spark.createDataFrame([(t, d, "x") for d, t in rows], "text string, doc_id long, data string")
    got = {r.doc_id: r for r in read_token_shards(write_token_shards(frame.repartition(3), shard_tokens=5000)).collect()}
    for doc, text in sorted(rows, key=lambda x: x[0]):
        ids = np.append(own.encode(text), 2).astype("<u4")
        assert tuple(got[doc]) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_shards(write_token_shards(frame.limit(0))).count() == 0
