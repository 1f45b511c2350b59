"""URL parts, rules and learned verdicts against brute force. All urls are made up for the test."""

from __future__ import annotations

import itertools
import math
import random
import re

from ballotbox.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def rule_for(host, path):
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(fits, key=len, default=None)


def test_rules_and_parts_equal_brute_force(spark):
    draw = random.Random(1)
    hosts = ["Example.com", "www.example.com", "a.www.example.com", "xexample.com", "b.net", "net", "É.org", "free-bets.org", ""]
    urls = ["".join(x) for x in itertools.product(["http://", "", "x://y://"], hosts, ["", "/en/a?q#f", "/es/", "/en", "?/es/", "#://com/", "/\nz"])]
    urls += [None, "", "://", *urls[:4], "http://" + "a" * 3000 + ".org/"]
    draw.shuffle(urls)
    pages = spark.createDataFrame([(i, u, "<p>free bets</p>", "x") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    got = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        host, path = parts(u)
        rule = rule_for(host, path)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == RULES.get(rule, "block" if got[i].block_odds > 0 else "allow")
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_best_split_equals_brute_force():
    counts = {"free": 50, "bets": 20, "be": 90, "ts": 1, "freeb": 2, "ets": 3}
    total = 1000

    def cost(words):
        return sum(math.log(total / counts[w]) if w in counts else math.log(total) + len(w) * math.log(10) for w in words)

    for name in ("freebets", "betsfree", "be", "xfreey"):
        cuts = [c for n in range(len(name)) for c in itertools.combinations(range(1, len(name)), n)]
        splits = [[name[a:b] for a, b in zip([0, *c], [*c, len(name)])] for c in cuts]
        known = {(i, j - i): counts[name[i:j]] for i in range(len(name)) for j in range(i + 1, len(name) + 1) if name[i:j] in counts}
        assert math.isclose(cost(url_filter.best_split(name, known, total)), min(map(cost, splits)))


def test_learned_words_block_unlisted_hosts(spark):
    text = "<p>cheap pills news today</p>" * 20
    urls = [f"http://cheappills{i % 3}.bad.com/x" for i in range(30)] + [f"http://newstoday{i % 3}.good.com/x" for i in range(30)]
    urls += ["http://pillscheap.org/x", "http://todaynews.org/x"]
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id int, url string, html string")
    rules = spark.createDataFrame([("bad.com/", "block"), ("good.com/", "allow")], "rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got[60] == (None, "block") and got[61] == (None, "allow")


def test_hidden_hosts_get_the_verdict_of_their_rules(spark):
    draw = random.Random(4)
    topics = {"block": ["cheap", "pills", "casino", "bonus", "loans"], "allow": ["garden", "history", "school", "museum", "weather"]}
    text = "<p>" + " ".join(sum(topics.values(), []) * 20) + "</p>"
    hosts = [(v, "".join(draw.sample(topics[v], 2)) + f"{i}.org", "".join(draw.sample(topics[v], 2))) for i in range(60) for v in topics]
    pages, rules, hidden = [], [], {}
    for i, (verdict, host, path) in enumerate(hosts):
        if i % 4 < 2:
            hidden[len(pages)] = verdict
        else:
            rules.append((f"{host}/", verdict))
        for n in range(1 if i % 4 < 2 else 1 + 20 * (verdict == "block")):  # rules that block are hit far more often
            pages.append((len(pages), f"http://{host}/{path}/{n}", text))
    judged = url_filter.judge(
        spark.createDataFrame(pages, "page_id int, url string, html string"), spark.createDataFrame(rules, "rule string, verdict string"))
    got = {r.page_id: r.verdict for r in judged.where("rule IS NULL").collect()}
    wrong = [v for i, v in hidden.items() if got[i] != v]
    assert len(got) == len(hidden) and wrong.count("allow") <= 1 and wrong.count("block") <= 1


def test_names_in_paths_are_segmented(spark):
    pages = [(0, "http://a.com/cheappills", "<p>cheap pills</p>"), (1, "http://b.org/pills-cheap", ""), (2, "http://b.com/x", ""), (3, "http://b.org/y", "")]
    rules = spark.createDataFrame([("a.com/", "block"), ("b.com/", "allow")], "rule string, verdict string")
    got = {r.page_id: r.block_odds for r in url_filter.judge(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()}
    assert got[1] > got[3]
