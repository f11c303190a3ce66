"""Url verdicts, web archives, nearest vectors and tool calls, on small made-up rows that include odd ones."""

from __future__ import annotations

import json
import random
import zipfile
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest

from reelhouse.llm import knn_join, tool_calls, url_filter, warc_zip
from reelhouse.llm.jobs import URL_RULES


def test_url_verdicts(spark):
    model = url_filter.fit_model(url_filter.labelled_urls(spark))
    wanted = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/de": ("m.example.com", "/de", "com/", "allow"),
        "http://a.net/fr/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://notcom/": ("notcom", "/", None, None),
        "http://a.com?q=/": ("a.com", "", None, None),
        "http://casino-win.example.org/en/3": ("casino-win.example.org", "/en/3", None, "block"),
        "http://library.example.org/en/3": ("library.example.org", "/en/3", None, "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(wanted)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, URL_RULES, model).collect()}
    for i, (host, path, rule, verdict) in enumerate(wanted.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict in ({verdict} if verdict else {"allow", "block"})


def test_url_model_on_names_it_has_not_seen(spark):
    """Hosts and paths made of words that are in the labelled table, but in no such name."""
    blocked = ["casino-bonus", "viagra-pills", "free-porn-cams", "poker-jackpot", "spam-links", "replica-watches"]
    allowed = ["museum-guide", "history-books", "school-library", "garden-birds", "city-weather", "science-forum"]
    urls = []
    for names, verdict in ((blocked, "block"), (allowed, "allow")):
        for name in names:
            urls += [(f"http://{name}.example.net/en/88", verdict), (f"http://www.example.org/de/{name}/88.html", verdict)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, (), url_filter.fit_model(url_filter.labelled_urls(spark))).collect()}
    for part in (0, 1):
        right = [found[i] == verdict for i, (_, verdict) in enumerate(urls) if i % 2 == part]
        assert sum(right) >= 0.9 * len(right), [urls[i] for i in found if found[i] != urls[i][1]]
    assert not url_filter.judge_urls(pages.where("page_id < 0"), URL_RULES, url_filter.fit_model(url_filter.labelled_urls(spark))).collect()


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    rows = [(5, "http://a/ä\r\nb", "same"), (2, "u", "same"), (9, None, None), (7, "v", ""), (None, "w", "é\r\n\r\nx"), (3, "l", "y" * 300_000), (2, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc_zip.write_archives(pages, str(tmp_path / "packed"))
    found = warc_zip.read_archives(spark, str(tmp_path / "packed")).drop("url").collect()
    first = {"same": 2, "": 7}
    wanted = []
    for i, _, html in rows:
        data, start = (html or "").encode(), first.get(html or "", i)
        wanted.append((i, len(data), b32encode(sha1(data).digest()).decode(), "response" if start == i else "revisit", None if start == i else start))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    for file in Path(tmp_path / "packed").glob("part-*"):
        with zipfile.ZipFile(file) as package:
            assert package.testzip() is None
            assert package.namelist() == [warc_zip.RECORDS, warc_zip.INDEX]
    monkeypatch.setattr(warc_zip, "READ_BLOCK", 50_000)
    spread = warc_zip.read_archives(spark, str(tmp_path / "packed"))
    assert spread.rdd.getNumPartitions() >= 300_000 // 50_000
    assert sorted(map(str, map(tuple, spread.drop("url").collect()))) == sorted(map(str, wanted))
    warc_zip.write_archives(pages.where("page_id < 0"), str(tmp_path / "empty"))
    assert warc_zip.read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_best_matches(spark, monkeypatch):
    pick = random.Random(2)
    vectors = [(i, [pick.gauss(0, 1) for _ in range(6)]) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 400)]
    bad = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6)]
    table = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")
    exact = {r.id: r.vector for r in knn_join.quantised(table, "vec_id", "embedding", 64).collect()}
    assert set(exact) == set(range(400))
    wanted = []
    for q in range(0, 400, 20):
        scores = sorted((-int(sum(a * b for a, b in zip(exact[q], v, strict=True))), i) for i, v in exact.items() if i != q)
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    found = knn_join.best_matches(table.where("vec_id % 20 = 0"), table)
    assert sorted(map(tuple, found.collect())) == wanted
    assert knn_join.best_matches(table, table.where("vec_id = 400")).count() == 0
    assert knn_join.best_matches(table.where("vec_id < 3"), table.where("vec_id < 3")).count() == 6
    monkeypatch.setattr(knn_join, "BLOCK", 64)
    monkeypatch.setattr(knn_join, "QUERY_BLOCK", 4)
    assert sorted(map(tuple, knn_join.best_matches(table.where("vec_id % 20 = 0"), table).collect())) == wanted
    assert not knn_join.best_matches(table.where("vec_id < 0"), table).collect()


def test_damaged_records_are_found():
    content = warc_zip.record(1, "u", b"page\r\n\r\n", None, "1970-01-01T00:00:00Z")
    assert warc_zip.parse_record(content)[:2] == (1, 8)
    with pytest.raises(ValueError, match="damaged"):
        warc_zip.parse_record(content.replace(b"page", b"pale"))


def test_arguments_that_cannot_be_written_as_json(spark):
    # Made-up arguments, deliberately broken.
    deep = "[" * 100_000 + "]" * 100_000
    odd = {'{"a":"\\ud800"}': "half a surrogate pair", deep: "nested too deeply", "[" * 150 + "]" * 150: "nested too deeply", '{"a":Infinity}': "not JSON", '{"a":1e999}': "number out of range"}
    calls = [(1, i, str(i), "add", text, None, "x") for i, text in enumerate(odd)]
    columns = "conv_id long, turn long, call_id string, name string, arguments string, parent_id string, status string"
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string, depth long")
    found = tool_calls.link_tool_calls(spark.createDataFrame(calls, columns), results, {"add": {}}).collect()
    for row in found:
        text = calls[row.turn][4]
        assert row.problems == [f"$: {odd[text]}"]
        assert json.loads(row.json)["arguments"] == text
    assert len(found) == len(odd)
    assert not tool_calls.link_tool_calls(spark.createDataFrame([], columns), results, {}).collect()


def test_tool_calls(spark):
    # Made-up calls: a chain of 40, a cycle, a repeated call, an unknown tool, broken arguments.
    calls = [(1, t, f"c{t}", "add", '{"b": 1, "a": 2}', f"c{t - 1}" if t else None) for t in range(40)]
    calls += [(2, 0, "x", "add", '{"a": "1"}', "y"), (2, 1, "y", "gone", "{", "x"), (2, 2, "z", "add", None, "missing"), (2, 2, "z", "add", None, "missing"), (2, 3, None, "add", '{"a":1}', None)]
    results = [(1, 1, "c0", "zwei"), (1, 0, "c0", "é"), (2, 9, "nobody", None), (2, 9, None, "lost")]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, parent_id string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        {"add": {"required": ["a"], "properties": {"a": {"type": "integer"}}}},
    ).collect()
    by = {(r.conv_id, r.call_id, r.status): r for r in found}
    assert len(found) == len(calls) + 2
    assert [by[1, f"c{t}", "unanswered"].depth for t in range(1, 40)] == list(range(1, 40))
    assert by[1, "c0", "linked"].json == '{"arguments":{"a":2,"b":1},"id":"c0","name":"add","result":"é"}'
    assert by[2, "x", "unanswered"].depth is None and by[2, "x", "unanswered"].problems == ["$.a: not of type integer"]
    assert by[2, "y", "unanswered"].problems == ["$: not JSON", "unknown tool"]
    assert by[2, "z", "unanswered"].depth == 0
    assert json.loads(by[2, "nobody", "uncalled"].json) == {"id": "nobody", "result": None}
    assert by[2, None, "uncalled"].depth is None
