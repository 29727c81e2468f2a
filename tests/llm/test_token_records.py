import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyho.llm.encoding import TextEncoder
from tallyho.llm.token_records import framed, payload_at, read_records, write_records

TEXTS = ["It's a test, DON'T!! panic... 12,5% of naïve ÉCOLE's", None, "", " \t\r\n", "a<|endoftext|>b <|endoftext|>", "İstanbul ΣΟΦΟΣ ßÄ.",
         "日本 語テスト，", "été ́x", "one  two\n\nthree", "x" * 3000, "word " * 5000, "a,b-c | d's ''"]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(folder, name):
    path = f"{folder}/{name}"
    texts = [t or "" for t in TEXTS]
    plain = Tokenizer.from_file(path)
    got = [ids.tolist() for ids in TextEncoder(path).encode(pa.array(texts))]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_round_trip_in_id_order(spark, folder, scratch):
    path = f"{folder}/word_bpe_49k.json"
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (100, TEXTS[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    write_records(docs, f"{scratch}/records", path, 2)
    got = sorted(read_records(spark, f"{scratch}/records").collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(got) == len(expected)
    for row, (doc_id, text, _) in zip(got, expected):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start) == (doc_id, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, folder, scratch):
    write_records(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", f"{folder}/word_bpe_49k.json", 2)
    assert read_records(spark, f"{scratch}/none").count() == 0


def test_damage_is_found():
    record = framed(b"12345678")
    assert payload_at(pa.BufferReader(record), 0, 8) == b"12345678"
    for at in (0, 9, 14, len(record) - 1):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            payload_at(pa.BufferReader(bytes(damaged)), 0, 8)
    assert zlib.crc32(b"12345678") != int.from_bytes(record[-4:], "little")
