"""Archives, personal data and vector search against plain versions."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinship.llm import nearest, personal, warc
from tests.llm.rows import ODD, documents, prose


def test_archives_round_trip(spark, scratch_dir):
    long = prose(1, 300)
    html = [*ODD, long, "other " + long, long, long, "y" * 999, "y" * 999, "z" * 1000, "z" * 1000]
    rows = [(i, None if i == 3 else f"http://example.org/{i}\n", h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(pages, f"{scratch_dir}/warc")
    found = {int(re.search(r"\d+", r.metadata[0].payload.decode())[0]): r for r in warc.assemble(warc.read_archives(spark, f"{scratch_dir}/warc")).collect()}
    assert set(found) == set(range(len(html)))
    for i, text in enumerate(html):
        data, response = (text or "").encode(), found[i].response
        same = [j for j, h in enumerate(html) if h == text]
        again = len(data) >= 1000 and i != max(same)
        assert response.record_type == ("revisit" if again else "response")
        assert response.refers_to == (found[max(same)].response.record_id if again else None)
        assert (response.payload_bytes, response.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert again or bytes(response.payload) == data
        assert len(found[i].request) == 1 and found[i].request[0].headers.startswith("GET ")
    assert found[3].response.target_uri is None


def test_pages_with_repeated_or_missing_ids_stay_apart(spark, scratch_dir):
    long = prose(1, 300)
    rows = [(None, "a", long, 1), (7, "a", "one", 1), (7, "a", "two", 1), (7, "b", "two", 1), (3, "c", long, 1), (None, None, None, 1), (5, "d", "same", 1), (5, "d", "same", 1)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, kept int"), f"{scratch_dir}/warc")
    found = warc.assemble(warc.read_archives(spark, f"{scratch_dir}/warc")).collect()
    told = sorted((r.metadata[0].payload.decode().strip(), r.response.record_type, r.response.payload_bytes) for r in found)
    assert told == sorted([("page-id: -", "revisit", len(long)), ("page-id: 7", "response", 3), ("page-id: 7", "response", 3), ("page-id: 7", "response", 3),
                           ("page-id: 3", "response", len(long)), ("page-id: -", "response", 0), ("page-id: 5", "response", 4)])


def test_assembly_keeps_records_without_a_response(spark):
    columns = [c.split()[0] for c in warc.RECORD.split(", ")]
    record = lambda *v: dict.fromkeys(columns) | dict(zip(columns, v, strict=False))
    rows = [record("a", "response"), record("b", "request", "a"), record("b", "request", "a"), record("c", "request", "lost"), record("d", "metadata", None)]
    found = {r.capture_id: r for r in warc.assemble(spark.createDataFrame(rows, warc.RECORD)).collect()}
    assert set(found) == {"a", "lost", "d"}
    assert len(found["a"].request) == 1 and found["a"].metadata is None and found["lost"].response is None


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_entities(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if d > "4" else 2 * int(d)) for i, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                out.append((kind, m.start(), m.end(), m[0]))
    return out


# Invented addresses and numbers.
PERSONAL = [
    *(t if t is None else t[:4000] for t in ODD), " ".join(f"n{i}@example.org" for i in range(300)),
    "x@y.zz_a@b.cc, \U0001f600 q.w+e@mail-1.example.com.", "a@b a@b. @c.d é@f.gh", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.255.000 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 2", "+49 (30) 1234-5678. +1 2 +123456789 +1234567890123456", "++1 555 0100 222 1.2.3.4",
]


def test_entities_match_the_plain_patterns(spark):
    rows = documents(spark, PERSONAL).select("doc_id", personal.entities(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.found] for r in rows] == [plain_entities(t) for t in PERSONAL]


def test_disclosing_terms(spark):
    texts = [f"{prose(i, 20)} agent zorblatt wrote from spy@example.org today {prose(i + 50, 20)}" for i in range(5)]
    texts += [f"{prose(i, 30)} wrote today {prose(i + 99, 9)}" for i in range(100, 200)] + PERSONAL
    found = {r.doc_id: r for r in personal.personal_data(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i in range(5):
        terms = {(t.kind, texts[i][t.start : t.end]) for t in found[i].terms}
        assert ("removed", "zorblatt") in terms and not {"wrote", "today"} & {t for _, t in terms}
    assert not any(found[i].terms for i in range(5, 105))
    spans = F.concat(personal.entities(F.col("text")), F.col("terms"))
    terms = spark.createDataFrame([(r.doc_id, r.terms) for r in found.values()], f"doc_id long, terms {personal.SPANS}")
    clean = documents(spark, texts).join(terms, "doc_id").select("doc_id", personal.sanitised(F.col("text"), spans).alias("text"))
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert "[EMAIL]" in clean[0] and "zorblatt" not in clean[0] and " wrote " in clean[0]
    assert clean[50] == texts[50]


def test_terms_disclose_entities_of_one_or_two_documents(spark):
    # Invented names and addresses.
    texts = [f"{prose(1, 20)} quillfeather wrote from one@example.org {prose(2, 20)}"]
    texts += [f"{prose(i, 20)} ombersley wrote from two@example.org {prose(i + 9, 20)}" for i in (3, 4)]
    texts += [f"{prose(i, 30)} wrote from {prose(i + 99, 9)}" for i in range(100, 300)]
    found = {r.doc_id: {t.value for t in r.terms} for r in personal.personal_data(documents(spark, texts)).collect()}
    assert [found[i] for i in range(3)] == [{"quillfeather"}, {"ombersley"}, {"ombersley"}]
    assert not any(found[i] for i in range(3, len(texts)))


def test_disclosing_terms_are_marked_in_the_whole_text(spark):
    # Invented names and an address.
    far = prose(1, 60)
    text = f"Bo Quillfeather, one@example.org {far} quillfeather {far} BO {far} QUILLFEATHER"
    others = [f"{prose(i, 60)}" for i in range(100, 300)]
    found = {r.doc_id: r for r in personal.personal_data(documents(spark, [text, *others])).collect()}
    names = [m.span() for m in re.finditer(r"(?i)\b(quillfeather|bo)\b", text)]
    assert sorted((t.start, t.end) for t in found[0].terms) == names and len(names) == 5


@pytest.mark.parametrize("blocks", [(8192, 1024), (40, 3)])
def test_top_products_match_all_products(spark, blocks):
    pick = np.random.default_rng(2)
    x = pick.integers(-9, 9, (200, 6)).astype(float)
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (250, [1.0, None]), (300, [float("nan")] * 6), (350, [float("inf")] * 6)]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v", 1)
    found = {}
    for r in nearest.top_products(vectors, vectors.where("id % 50 = 0"), 5, 8, *blocks).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    for q in range(0, 200, 50):
        best = sorted((-int(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:5]
        assert found.pop(q) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not found


def test_top_products_of_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0, 3.0])], "id long, x array<double>")
    assert [tuple(r) for r in nearest.top_products(vectors, vectors.where("id = 0")).collect()] == [(0, 1, 1, 2)]
    assert nearest.top_products(vectors.where("false"), vectors.where("false")).collect() == []
