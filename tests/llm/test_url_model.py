"""URL rules against plain Python, and the character models on URLs without a rule."""

import re

from wattline.llm.url_model import RULES, judge_urls

PAGES = "page_id long, url string, html string, host string, score string"


def host_and_path(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    if not m:
        return "", ""
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]


def longest_rule(host, path):
    fits = [r for r in RULES if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


URLS = [None, "", "no scheme", "http://", "://", "http://EXAMPLE.com/en/a?b#c", "http://www.example.com/en/",
        "http://a.www.example.com/en/x", "http://example.com/EN/", "http://example.com", "http://com/",
        "http://notexample.com/en/", "https://x.net/es/y", "https://x.net/fr/", "https://x.net/de/",
        "http://a://b/c", "http://h\u00c9.net/\u00fc\n/es/", "x.net/es/", "http://net?/es/", "http://a.org/" + "p" * 50_000]


def test_rules_hosts_and_paths(spark):
    rows = [(i, u, "h", "x", "y") for i, u in enumerate(URLS)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = host_and_path(url)
        rule = longest_rule(host, path)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict == RULES[rule] if rule else found[i].verdict in ("allow", "block")


def test_models_learn_from_settled_urls(spark):
    """Spam words sit in blocked URLs; new hosts with them are blocked, others allowed."""
    good, bad = ("garden", "history", "science", "library"), ("casino", "poker", "jackpot", "slots")
    rows = [(f"http://{w}{i}.com/{w}/{good[i % 4]}",) for i in range(200) for w in good]
    rows += [(f"http://{w}{i}.net/es/{w}/{bad[i % 4]}",) for i in range(200) for w in bad]
    asked = {f"http://{w}.org/{w}/{words[0]}": verdict
             for words, verdict in ((good, "allow"), (bad, "block")) for w in words}
    rows = [(i, r[0], "", "x", "y") for i, r in enumerate([*rows, *((u,) for u in asked)])]
    out = judge_urls(spark.createDataFrame(rows, PAGES)).where("rule IS NULL").collect()
    urls = {i: u for i, u, *_ in rows}
    assert {urls[r.page_id]: r.verdict for r in out} == asked


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "http://a.org/x", "", "x", "y")] * 3 + [(None, "http://b.com/", "", "x", "y")]
    out = judge_urls(spark.createDataFrame(rows, PAGES)).collect()
    assert len(out) == 4 and len({r.score for r in out if r.page_id == 1}) == 1
    assert judge_urls(spark.createDataFrame([], PAGES)).collect() == []
