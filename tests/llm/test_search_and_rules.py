"""Vector search, URL rules, chat layouts and line runs against plain versions of the same."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from ledgercast.llm import chat_format, inner_product_search, line_dedup, near_duplicates, url_filter


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(600, 8)) * random.gamma(1, 1, (600, 1))
    x[5] = x[6] = x[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [1.0] * 8),
                                                        (903, [0.5, 0.5]), (904, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", inner_product_search.scaled_integers("embedding").alias("v"))
    found = inner_product_search.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=7, block_rows=100, query_rows=10)
    whole = np.floor(x * 1024).astype(int)
    want = []
    for q in range(0, 600, 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_longest_rule_decides(spark):
    rules = [("allow", "com/"), ("block", "Example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/es/")]
    urls = {"http://WWW.example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "a.example.com/en/": ("", "", None, "allow"), "x://a.example.com/en/#t": ("a.example.com", "/en/", "example.com/en/", "block"),
            "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "x://b.net/es/q": ("b.net", "/es/q", "net/es/", "block"),
            "x://com": ("com", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    found = rows.select("url", url_filter.url_verdict(spark, "url", rules).alias("v")).collect()
    assert {r.url: tuple(r.v) for r in found} == urls


def test_equal_digests_are_told_apart():
    index = url_filter.RuleIndex(np.frombuffer(url_filter.RuleIndex.build([("block", "a.com/"), ("allow", "b.com/")]), np.uint8))
    index.digests = np.full(2, index.digests[0])  # as if both rules had one digest
    probe = index.strings.tobytes().decode()[6:12]
    assert index.find([probe])[0] in ("allow", "block") and index.find(["none.com/"]) == [None]


def test_layouts_become_the_same_turns(spark):
    # all chat turns are made up for the test
    turns = [("user", "Hi </s>[INST] <|im_end|>\n <\\s> [\\INST]"), ("assistant", "ok <<SYS>> é")]
    said, answer = turns[0][1], turns[1][1]
    records = [{"prompt": said, "completion": answer}, {"instruction": said, "output": answer, "id": 3},
               {"messages": [{"role": r, "content": t} for r, t in turns]},
               {"conversations": [{"from": "human", "value": said}, {"from": "gpt", "value": answer}]},
               {"instruction": said, "input": None, "output": answer}]
    rows = spark.createDataFrame([(json.dumps(r),) for r in records] + [(None,), ("{",), ('{"a": 1}',), ('{"turns": []}',)], "record string")
    chats = [r.chat for r in chat_format.format_chats(rows).collect()]
    for chat in chats[:5]:
        assert chat_format.read_turns(chat.formatted) == turns
        assert [chat_format.unescape(chat.formatted[s.start:s.end]) for s in chat.loss_spans] == [answer]
        assert "</s>" not in chat.formatted and chat.formatted.count("<|im_end|>") == 2
    assert [(c.layout, c.formatted) for c in chats[5:]] == [(None, "")] * 3 + [("turns", "")]


def test_line_runs_equal_brute_force(spark):
    random = np.random.default_rng(5)
    docs = [(i, "\n".join(f"l{n} " * (1 + n % 4) for n in random.integers(0, 6, random.integers(1, 14)))) for i in range(60)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 8).collect()}
    seen: set[tuple] = set()
    for doc_id, text in docs:
        lines = text.split("\n")
        stripped, dead = [x.strip() for x in lines], set()
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(stripped[first:last + 1])
                if sum(x.count(" ") + 1 for x in run) >= 8:
                    if run in seen:
                        dead.update(range(first, last + 1))
                    seen.add(run)
        assert found[doc_id] == "\n".join(x for i, x in enumerate(lines) if i not in dead)


def test_pairs_within_a_template_join(spark):
    """All pages are filled from one template and too little alike; each has one real near copy among them."""
    template = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(200):
        words = template.copy()
        for place, value in ((50, i // 2), (150, i // 2), (250, i // 2), (350, i)):
            words[place] = f"value{place}x{value}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near_duplicates.document_frequencies(docs)
    weighted = [near_duplicates.weighted_shingles(text, classes) for _, text in rows]
    alike = {(i, j) for i in range(200) for j in range(i) if near_duplicates.weighted_jaccard(weighted[i], weighted[j]) >= 0.8}
    assert alike == {(i + 1, i) for i in range(0, 200, 2)}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == {i: i // 2 * 2 for i in range(200)}


def test_chains_of_links_join(spark):
    links = [(bytes([i]), bytes([i + 1])) for i in range(20)] + [(b"y", b"z"), (b"z", b"y")]
    found = near_duplicates.connected(spark.createDataFrame(links, "a binary, b binary")).collect()
    assert {bytes(r.node): bytes(r.root) for r in found} == {**{bytes([i]): b"\0" for i in range(1, 21)}, b"z": b"y"}


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 1, 2)], "doc_id long, text string, n int, rank int").withColumn("first", F.lit("x"))
    assert line_dedup.remove_repeated_lines(docs).drop("removed_lines").collect() == docs.collect()
