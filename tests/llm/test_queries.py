"""What the named analyses return, against plain versions over small tables."""

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import tiktoken

from kinship.llm import bpe, queries
from tests.llm.rows import ODD, documents, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [*ODD, *(prose(i, 30) for i in range(5))]


def test_round_trip_digests(spark, scratch_dir):
    documents(spark, TEXTS).write.parquet(f"{scratch_dir}/documents.parquet")
    whole = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.token_bytes(RANKS), special_tokens={})
    for r in queries.token_round_trip(spark, scratch_dir).collect():
        text = TEXTS[r.doc_id] or ""
        ids = whole.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest())


def test_languages_hold_a_third_of_the_documents_out(spark, scratch_dir):
    documents(spark, TEXTS).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = queries.document_languages(spark, scratch_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))}
    assert all(r.lang_pred == ("en" if any(c.isalpha() for c in TEXTS[r.doc_id] or "") else "und") for r in rows)


def test_errors_of_vector_codes_add_up_by_label(spark, scratch_dir):
    pick = np.random.default_rng(1)
    rows = [(i, pick.normal(size=16).tolist(), None if i % 4 == 0 else i % 4) for i in range(80)] + [(80, None, 1), (81, [float("nan")] * 16, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = queries.vector_codes_of_embeddings(spark, scratch_dir).collect()
    errors = {k: sum(r.error for r in found if r.vec_id % 4 == k) for k in range(4)}
    assert sorted(r.vec_id for r in found) == list(range(80))
    assert all(r.label_error == errors[r.vec_id % 4] and len(r.code) == 16 and int(r.code, 16) & 0xF0F0F0F0F0F0F0F0 == 0 for r in found)
