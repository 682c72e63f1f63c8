import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clickpulse.llm import bpe, packing, token_counts, token_files
from clickpulse.llm.pretokens import tokenizer_encoder
from clickpulse.llm.range_coder import decode_blocks, encode_blocks

RANKS, BYTES, WORDS = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"


def vocabulary(name):
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library_ids(name, text):
    return Tokenizer.from_buffer(vocabulary(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(("name", "words"), [(BYTES, False), (WORDS, True)])
def test_piecewise_ids_equal_the_librarys(name, words, texts):
    rng = np.random.default_rng(3)
    letters = [*"ab'sstremldvL  \n\t.,!?09", "'re", "'LL", "<|endoftext|>", *map(chr, range(0x300)), "中", "😀"]
    noise = ["".join(rng.choice(letters, n)) for n in rng.integers(0, 12, 3000)]
    found = tokenizer_encoder(vocabulary(name), words).encode([*texts, *noise])
    tokenizer = Tokenizer.from_buffer(vocabulary(name))
    for text, ids in zip([*texts, *noise], found, strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_encoding_equals_the_library_and_decodes_to_the_text(documents):
    table = {line.split()[0]: int(line.split()[1]) for line in vocabulary(RANKS).splitlines()}
    import base64
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={base64.b64decode(k): v for k, v in table.items()})
    ranks = vocabulary(RANKS)
    encoded = bpe.encode_documents(documents, ranks, chunk_chars=200, overlap_chars=20)
    found = bpe.decode_documents(encoded, ranks).collect()
    expected = Counter((r.doc_id, r.text or "") for r in documents.collect())
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in found) == expected
    for row in found:
        assert row.tokens == library.encode_ordinary(bytes(row.decoded).decode())


def test_encoder_searches_special_tokens_by_one_string():
    """An encoder without special tokens looks for them at every character."""
    encoding = bpe._encoding(vocabulary(RANKS), bpe.SPLIT_PATTERN)
    assert encoding.special_tokens_set == {bpe.UNUSED}
    text = f"a {bpe.UNUSED} b{bpe.UNUSED}"
    ids = encoding.encode_to_numpy(text, disallowed_special=()).tolist()
    assert max(ids) < encoding.max_token_value
    assert ids == encoding.encode_ordinary(text)


def test_long_text_is_cut_into_pieces(documents):
    from pyspark.sql import functions as F
    texts = documents.where("doc_id = 14").limit(1).selectExpr("doc_id id", "0L key", "1L copies", "text")
    pieces = bpe.stitched_pieces(texts, 200, 20, bpe.SPLIT_PATTERN)
    assert pieces.count() > 20
    assert pieces.agg(F.max(F.length("text"))).first()[0] < 300


def test_range_coder_round_trip():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 2**20, n).astype(np.uint32) for n in rng.integers(0, 300, 40)]
    blocks += [np.zeros(500, np.uint32), np.full(400, 2**20 - 1, np.uint32), np.arange(300, dtype=np.uint32), np.zeros(0, np.uint32)]
    coded = encode_blocks(blocks)
    assert [b.tolist() for b in decode_blocks(coded, [len(b) for b in blocks])] == [b.tolist() for b in blocks]
    assert len(coded[40]) < 100


def test_token_files_give_each_documents_place(documents, nothing, spark, tmp_path):
    token_files.write_token_files(documents, f"{tmp_path}/ids", vocabulary(BYTES))
    found = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    rows = sorted(documents.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for row, got in zip(rows, found, strict=True):
        ids = [*library_ids(BYTES, row.text), 0]
        assert tuple(got) == (row.doc_id, start, len(ids), crc(ids))
        start += len(ids)
    token_files.write_token_files(nothing, f"{tmp_path}/none", vocabulary(BYTES))
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_damaged_token_file_is_reported(documents, spark, tmp_path):
    from pyspark.sql import functions as F
    token_files.write_token_files(documents, f"{tmp_path}/ids", vocabulary(BYTES))
    damaged = spark.read.parquet(f"{tmp_path}/ids").withColumn("crc32", F.col("crc32") + 1)
    damaged.write.parquet(f"{tmp_path}/damaged")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(spark, f"{tmp_path}/damaged").collect()


def test_token_counts_equal_the_librarys(documents, nothing):
    found = token_counts.count_tokens(documents, vocabulary(WORDS), limit=100).collect()
    expected = []
    for row in documents.collect():
        n = len(library_ids(WORDS, row.text))
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 100))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert token_counts.count_tokens(nothing, vocabulary(WORDS)).count() == 0


def test_proven_whole_tokens():
    known = dict(token_counts.whole_tokens(vocabulary(WORDS)))
    assert len(known) > 20_000
    assert all(library_ids(WORDS, word) == [known[word]] for word in ("the", "hello", "."))


def test_packed_sequences_hold_every_id_once(documents, nothing):
    pieces = packing.pack_documents(documents, vocabulary(WORDS)).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.tokens) == p.length and crc(p.tokens) == p.ids_crc32
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for row in documents.dropDuplicates(["doc_id"]).collect():
        ids = [*library_ids(WORDS, row.text), 2]
        own = sorted(by_document[row.doc_id], key=lambda p: p.start)
        copies = 2 if row.doc_id == 14 else 1
        assert sum(p.length for p in own) == copies * len(ids) and {p.doc_tokens for p in own} == {len(ids)}
        if copies == 1:
            assert [i for p in own for i in p.tokens] == ids
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].context <= 4096
        assert own[0].context.bit_count() == 1
    assert packing.pack_documents(nothing, vocabulary(WORDS)).count() == 0


def test_short_documents_stay_in_short_contexts():
    sizes = Counter(size for size, _ in packing.pack_lengths([300] * 1000 + [4000] * 50))
    assert sizes[4096] == 50 and sizes[512] > 500
