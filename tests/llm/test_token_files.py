"""Stored token ids against the tokenizer itself, and partial reads."""

from __future__ import annotations

import os
import random
import uuid
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pedalflow.llm import jobs, token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def odd_texts(seed: int, n: int, longest: int = 40) -> list[str]:
    """Made-up strings of letters, signs, marks and blanks that a tokenizer may treat apart."""
    rng = random.Random(seed)
    parts = [*"abzASt.,()!-129 \n\t\xa0\x85éÉßñ×÷ªµİıΣς̧́̊中文が😀\x00\x1f\x0b<|>", "'s", "'S", "'re", "don't", "<|endoftext|>", "W̊", " the "]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_words_encode_like_whole_texts(tokenizer_file, plain):
    encoder, texts = token_files.WordEncoder(tokenizer_file.read_bytes()), odd_texts(1, 3000)
    assert encoder.encode([t.encode() for t in texts], 1).to_pylist() == [plain(t) for t in texts]


def test_a_full_memory_of_words_starts_afresh(tokenizer_file, plain, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    encoder = token_files.WordEncoder(tokenizer_file.read_bytes())
    for text in odd_texts(2, 50, 200):
        assert encoder.encode([text.encode()], 1).to_pylist() == [plain(text)]


@pytest.fixture(scope="module")
def stored(spark, scratch, tokenizer_file):
    """Files of texts with repeated and null ids, null, empty and very long texts, and clashing column names."""
    rows = [(i * 3, t, "x", 5) for i, t in enumerate(odd_texts(3, 400))]
    rows += [(None, "no id", "x", 5), (30, "same id", "x", 5), (30, "same id", "x", 5), (7, None, "x", 5), (8, "", "x", 5), (9, "very long text, " * 200_000, "x", 5)]
    path = os.path.join(scratch, f"tokens-{uuid.uuid4().hex}")
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, shard int").repartition(4)
    token_files.write_tokens(docs, path, tokenizer_file.read_bytes(), page_bytes=4096)
    return rows, path


def test_documents_follow_each_other_by_id(spark, stored, plain):
    rows, path = stored
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: (r.start, r.n_tokens))
    key = lambda i: (i is not None, i or 0)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=key)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert sorted((*key(r.doc_id), r.ids) for r in found) == sorted((*key(i), plain(t)) for i, t, *_ in rows)


def test_files_can_be_read_in_part(spark, stored):
    rows, path = stored
    file = pq.ParquetFile(max(Path(path).glob("*.parquet"), key=lambda p: p.stat().st_size)).metadata
    columns = {c.path_in_schema: c for c in (file.row_group(0).column(i) for i in range(file.num_columns))}
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings and columns["start"].encodings == ("DELTA_BINARY_PACKED",)
    counts = token_files.read_tokens(spark, path).where("doc_id between 30 and 60").select("doc_id", "n_tokens")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,30)" in plan and "ids:array" not in plan
    assert counts.count() == sum(r[0] is not None and 30 <= r[0] <= 60 for r in rows)


def test_checksums_of_stored_ids(spark, plain, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    texts = {4: "One text", 2: None, 9: "another, longer text"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.stored_tokens(spark, str(folder)).collect()}
    start = 0
    for i in sorted(texts):
        ids = np.array(plain(texts[i]), "<u4")
        assert found.pop(i) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


def test_no_documents(spark, scratch, tokenizer_file):
    path = os.path.join(scratch, f"tokens-{uuid.uuid4().hex}")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file.read_bytes())
    assert token_files.read_tokens(spark, path).count() == 0
