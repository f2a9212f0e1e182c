from __future__ import annotations

import datetime as dt

from storefront.llm.chat import chat_report, format_chats, read_chat
from storefront.llm.revisits import canonical_url, resolve_revisits

MARKS = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s> [\\TEXT] [NEXT]", "<", "s>", "\\", "[", "", None]


def test_chats_read_back(spark):
    # Made-up turns that hold the marks of the template, in every role.
    rows = [(1, i, "assistant" if i % 3 else role, text)
            for i, (text, role) in enumerate(zip(MARKS * 3, ["user", None, "[TEXT]", "tool"] * 6))]
    chats = spark.createDataFrame(rows + [(None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in format_chats(chats).select(
        "conv_id", "segments", read_chat().alias("turns")).collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [
        (r or "", t or "") for _, _, r, t in rows]
    assert [(t["role"], t["text"]) for t in found[None]["turns"]] == [("", "")]
    report = chat_report(chats).where("conv_id = 1").first()
    assert report["loss_chars"] == sum(len(t or "") for _, _, r, t in rows if r == "assistant")
    assert chat_report(chats.limit(0)).count() == 0


def test_revisits(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    a, b = {"etag": "a", "type": "html", "date": "1"}, {"etag": "b"}
    # Made-up captures of one page and of a few odd ones.
    rows = [(1, "http://X.example/p/", at(1, 1), 200, a), (2, "https://x.example:443/p#t", at(1, 2), 304,
             {"etag": "a", "date": "2", "type": "none"}), (3, "https://x.example/p", at(9, 1), 304, a),
            (4, "https://x.example/p", at(9, 1), 200, b), (5, "https://x.example/p", at(9, 2), 304, a),
            (6, "https://y.example/", at(1, 1), 304, a), (7, None, at(1, 1), 304, a),
            (8, "https://x.example/p", None, None, None), (9, "https://x.example/p", at(9, 3), 304, b)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, "
                                           "status int, headers map<string,string>")
    found = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert {i: (r["outcome"], r["source_id"]) for i, r in found.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("resolved", 1), 4: ("full", 4), 5: ("changed", None),
        6: ("unmatched", None), 7: ("unmatched", None), 8: ("other", None), 9: ("resolved", 4)}
    assert found[2]["headers"] == {"etag": "a", "date": "2", "type": "html"}
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTP://user@Ex.example:80/A?utm_source=x&b=1#f", "https://ex.example:8080/?gclid=1", "ftp://x"]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url("url"))
    assert [r[0] for r in found.collect()] == ["https://ex.example/A?b=1", "https://ex.example:8080",
                                               "ftp://x"]
