"""Removal of site templates against a slow plain version, and odd pages."""

import random
import time
from collections import defaultdict
from html.parser import HTMLParser

import pytest

from cyclestat.llm import templates
from cyclestat.session import ensure_checkpoint_dir

FIELDS = "page_id long, url string, html string, body string, host string"


class Tree(HTMLParser):
    """Nested lists of a well-formed page."""

    def __init__(self, page):
        super().__init__()
        self.root = self.top = []
        self.path = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        child = [tag]
        self.top.append(child)
        self.path.append(self.top)
        self.top = child

    def handle_endtag(self, tag):
        self.top = self.path.pop()

    def handle_data(self, data):
        self.top.append((data,))


def parts(node):
    for child in node:
        if isinstance(child, list):
            yield child
            yield from parts(child)


def words(node, gone):
    if node in gone:
        return []
    return [w for child in node[0 if isinstance(node[0], (list, tuple)) else 1:] for w in (
        words(child, gone) if isinstance(child, list) else [" ".join(child[0].split())])]


@pytest.fixture(scope="module")
def pages():
    """Made-up sites: a notice on a third of one site's pages, a box on all of another's, and a sentence common everywhere."""
    draw, out = random.Random(2), []
    for host, n in (("big.example", 150), ("other.example", 120), ("third.example", 80), ("small.example", 6)):
        for i in range(n):
            body = [f"<p>Story {host} {i}</p>"]
            if draw.random() < 0.2:
                body.append("<p>As everybody knows, it rained.</p>")
            if host == "big.example" and i % 3 == 0:
                body.insert(0, "<section><div>We moved</div><div>to a new place</div></section>")
            if host in ("other.example", "small.example"):
                body.append(f"<div><p>About {host}</p></div>")
            out.append((len(out), f"https://{host}/{i}", f"<div>{''.join(body)}</div>"))
    return out


def test_templates_match_a_plain_version(spark, pages):
    ensure_checkpoint_dir(spark)
    having, size = defaultdict(set), defaultdict(int)
    for i, url, page in pages:
        host = url.split("/")[2]
        size[host] += 1
        for part in parts(Tree(page).root):
            having[host, str(part)].add(i)
    expected = {}
    for i, url, page in pages:
        host, tree = url.split("/")[2], Tree(page).root
        gone = []
        for part in parts(tree):
            n = len(having[host, str(part)])
            others = sum(len(having[h, str(part)]) for h in size if h != host) / (sum(size.values()) - size[host])
            share = n / size[host]
            if n >= min(20, max(3, size[host] / 2)) and (share >= 0.5 or share >= max(0.02, 2 * others)):
                gone.append(part)
        expected[i] = " ".join(words(tree, gone))
    found = templates.main_text(spark.createDataFrame([(*p, "x", "y") for p in pages], FIELDS).repartition(4)).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert "We moved" not in " ".join(expected.values()) and "everybody knows" in " ".join(expected.values())


def test_quotes_open_values_only_after_an_equals_sign():
    text = lambda page: " ".join(t for t, _ in templates.page_blocks(page))
    assert text('<img alt="5" tall"> hello world') == "hello world"
    assert text("<p title='a > b' x=\"<p>\">one</p><p it's>two</p> 3 < 4 <5") == "one two 3 < 4 <5"
    assert text('before <a href="never closed> lost') == "before"
    assert text("a<!-- b --><!doctype html></ c>d") == "ad"


@pytest.mark.parametrize("piece", ["<b ", "<div>x", "<p>x<b>", "</i><b>", "<!-- ", "<a b='", "<li><ul>y", "<x y=", "<", "<script>"])
def test_broken_and_nested_pages_take_linear_time(piece):
    start = time.perf_counter()
    templates.page_subtrees(templates.page_blocks(piece * (1_000_000 // len(piece))))
    assert time.perf_counter() - start < 20


def test_missing_values_and_empty_tables(spark):
    ensure_checkpoint_dir(spark)
    rows = [(None, "https://a.example/", "<p>one</p>", "", ""), (1, None, "<p>two</p>", "", ""), (2, "https://a.example/", None, "", "")]
    pages = spark.createDataFrame(rows, FIELDS)
    assert {r["page_id"]: r["text"] for r in templates.main_text(pages).collect()} == {None: "one", 1: "two", 2: ""}
    assert templates.main_text(pages.limit(0)).count() == 0
