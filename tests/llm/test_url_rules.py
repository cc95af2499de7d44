"""URL rules against a plain scan of all rules; hosts and rules are made up."""

import os
import random

import pytest

from oracle import assert_same, duck
from rollcall.llm import url_rules

PAGES = "page_id long, url string, host string, rule long"


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), verdict, h + p) for verdict, h, p in rules
               if (h == "" or ("." + host).endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


@pytest.mark.parametrize("cascade_keys, chance", [(1000, 1 / 16), (25, 0.5)])
def test_verdicts_match_a_scan_of_all_rules(spark, cascade_keys, chance):
    draw = random.Random(6)
    names = ["ab", "cd", "ef", "test", "net"]
    urls = [f"http{draw.choice(['', 's'])}://{'.'.join(draw.choices(names, k=draw.randint(1, 4)))}"
            f"{draw.choice(['', '/', '/en/', '/en', '/de/x', '/de?/en/', '#/', '/a/b/c'])}" for _ in range(600)]
    urls += [None, "", "no address", "x://", "A://B.Test/EN/", "a\nb://x.net/en/", "http://é.test/é/ü", "u://a://b/", "http://" + "ab." * 3000 + "net/"]
    rules = {(draw.choice(["allow", "block"]), ".".join(draw.choices(names, k=draw.randint(1, 3))),
              draw.choice(["", "/", "/en/", "/de", "/a/b"])) for _ in range(60)} | {("block", "é.test", "/é"), ("allow", "", "/a/b/c")}
    pages = spark.createDataFrame([(i, url, "old", 7) for i, url in enumerate(urls + urls[:5])], PAGES)
    table = spark.createDataFrame([*rules, (None, "ab", "/"), ("block", None, "/"), ("block", "ab", None)], "verdict string, host string, path string")
    found = url_rules.judge(pages, table, cascade_keys, chance).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found) == sorted(
        (i, host, path, rule or "", verdict) for i, url in enumerate(urls + urls[:5])
        for host, path, rule, verdict in [plain_verdict(url, rules)])


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.test/", None, None)], PAGES)
    rules = spark.createDataFrame([("block", "test", "")], "verdict string, host string, path string")
    assert url_rules.judge(pages.where("false"), rules).count() == 0
    assert [(r.rule, r.verdict) for r in url_rules.judge(pages, rules.where("false")).collect()] == [(None, "allow")]
    assert [(r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()] == [("test", "block")]


def test_page_verdicts_match_their_statement(spark, data_root):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_root, folder)
        if os.path.isdir(path):
            assert_same(url_rules.page_verdicts(spark, path), duck(path), url_rules.PAGE_VERDICTS_SQL)
