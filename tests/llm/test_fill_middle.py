from __future__ import annotations

import hashlib

import pytest

from fleetshift.llm.fill_middle import TEXT, cut, digest, fill_in_middle, read


def expected(doc_id, text):
    text = text or ""
    draw = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or h[2] % 100 >= 90 or "<P>" in text or "<S>" in text or "<M>" in text:
        return "plain", text, None, None
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    first, middle, last = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", f"<S>{last}<P>{first}<M>{middle}", a, b - a
    return "psm", f"<P>{first}<S>{last}<M>{middle}", a, b - a


def test_forms_and_restored_texts(repeated_docs, spark):
    # made up: texts that hold sentinels or parts of them
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(
        ["<P>", "a<S>b", "<M", "<<S", "P><S", "\U0001f600<" * 40, ">" * 30] * 9)], "doc_id long, text string")
    docs = repeated_docs.select("doc_id", "text", "source").unionByName(odd, allowMissingColumns=True)
    rows = fill_in_middle(docs).collect()
    assert len(rows) == docs.count() and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r["text"] or ""
        assert r["n"] == len(text)
        assert (r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == expected(r["doc_id"], text)
        assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_cuts_split_pieces():
    pieces = cut(cut([(TEXT, 0, 9)], 6), 2)
    assert pieces == [(TEXT, 0, 2), (TEXT, 2, 6), (TEXT, 6, 9)]
    assert cut([(TEXT, 0, 9)], 9) == [(TEXT, 0, 9), (TEXT, 9, 9)]
    assert list(read(pieces[::-1], "abcdefghi", block=2)) == ["gh", "i", "cd", "ef", "ab"]
    assert digest(pieces, "abcdefghi") == hashlib.sha256(b"abcdefghi").hexdigest()
    with pytest.raises(ValueError):
        cut(pieces, 10)


def test_clashing_names_and_no_rows(odd_docs, no_docs):
    clash = odd_docs.selectExpr("doc_id", "text", "source form", "key n", "key _other")
    rows = fill_in_middle(clash, texts=False).collect()
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"} and not any(r["output"] for r in rows)
    assert fill_in_middle(no_docs).collect() == []
