"""Personal data, secrets, token counts and URL verdicts. All personal data, credentials and sites are made up."""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm import chain, pii, queries, secrets, token_counts, url_filter

DOCS = "doc_id long, text string, known string, random string"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def test_emails_equal_the_plain_pattern():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("ab@@..1 -%+é", k=rng.randint(0, 30)))
        assert list(pii.emails(text)) == [m.span() for m in EMAIL.finditer(text)]


def test_personal_data_in_odd_rows(spark):
    long = "word " * 50_000 + "1" * 50_000 + "a" * 50_000
    rows = [
        (1, "é bo@x.example.com, 10.0.0.256 192.0.2.1 then 4000 0000 0000 0002", None, None),
        (2, "ring 0171 555 0199 now, or +44 20 7946 0018", None, None),
        (3, "version 4.0 of 12 parts costs 1,299.00", None, None),
        (4, long, None, None), (5, None, None, None), (6, "", None, None), (None, "+1 2", None, None),
    ]
    found = {r.doc_id: (r.fixed, r.added) for r in pii.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {
        1: ("email:2:18,ip:31:40,card:46:65", ""), 2: ("phone:27:43", "phone:5:18"),
        3: ("", ""), 4: ("", ""), 5: ("", ""), 6: ("", ""), None: ("", ""),
    }
    assert pii.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_only_plain_digits_count_in_numbers():
    text = "card 4000 0000 0000 000² or 020 7946 09²5 now"
    assert pii.added_spans([text], [[]], chain.trained()) == [[(28, 3, "phone", 41)]]
    assert pii.is_card("4000 0000 0000 0002") and not pii.is_phone("²" * 12)


def test_labels_do_not_depend_on_the_batch():
    words = [["ring", "0171", "555", "0199", "now"], ["12"] * 3000, [], ["mail", "bo@x.example.com"]]
    sentences = [chain.shapes(w) for w in words]
    model = chain.trained()
    assert model.decode(sentences, 50) == model.decode(sentences) == [model.decode([s])[0] for s in sentences]


HELD_OUT = """
please ring {phone:0161 555 0177} about the flat
her number was {phone:(044) 555-0166} last year
text {phone:555-0133} for the code
the form goes to {email:jo.m@post7.example.org} by noon
{email:sales@example.com} will answer
we saw {ip:203.0.113.9} in the log
charged to {card:4111 1111 1111 1111} twice
chapter 12 of 30 was read
released in 2011 as version 3.2
they sold 4,500.00 worth of 17 goods
at 09:45 on 2023-11-02 it rained
order 20031177 left the shop
"""


def test_labels_of_lines_that_were_not_in_the_fit(monkeypatch):
    model = chain.trained()
    monkeypatch.setattr(chain, "LABELLED", HELD_OUT)
    lines = chain.labelled_sentences()
    paths = model.decode([chain.shapes(words) for words, _ in lines])
    pairs = [pair for path, (_, labels) in zip(paths, lines) for pair in zip(path, labels)]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.95


def test_secrets_equal_the_plain_patterns(spark):
    rng = random.Random(7)
    parts = ["token", "Secret", "API_KEY", "passwd", " ", '"', "=", ": ", "abc", "0f" * 9, "AKIA" + "Q7" * 8, "AKIA", "é", "deadbeef" * 2, "x.y/z" * 3]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14))), None, None) for i in range(600)] + [(None, None, None, None)]
    for r in secrets.scan(spark.createDataFrame(rows, DOCS)).collect():
        text = "" if r.doc_id is None else rows[r.doc_id][1]
        known = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
        known += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        known += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [tuple(s) for s in r.known] == sorted(known)
    assert secrets.scan(spark.createDataFrame([], DOCS)).count() == 0


def test_random_strings_are_found_unless_allowed(spark):
    rows = [
        (1, "use q7Rz2LkP9xWb4TnV8sYd1Mc to log in", None, None),
        (2, "id 123e4567-e89b-12d3-a456-426614174000 and supercalifragilisticexpialidocious", None, None),
        (3, "example-q7Rz2LkP9xWb4TnV8sYd1Mc", None, None), (4, "aaaaaaaaaaaaaaaa1111111111111111", None, None),
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.random] for r in secrets.scan(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: [("entropy", 4, 27)], 2: [], 3: [], 4: []}


def test_random_letters_are_found_and_names_are_not(spark):
    rng = random.Random(13)
    letters = "abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rng.choices(letters + letters.upper(), k=32)) for _ in range(200)]  # made up for the test
    names = ["AbstractUserAccountRepository", "getElementsByClassName", "internationalization_of_numbers", "MAXIMUM_CONNECTION_TIMEOUT",
             "Donaudampfschifffahrtsgesellschaft", "supercalifragilisticexpialidocious", "createTemporaryDirectoryFor"]
    rows = [(i, f"key {w} end", None, None) for i, w in enumerate(keys + names)]
    found = {r.doc_id for r in secrets.scan(spark.createDataFrame(rows, DOCS)).collect() if r.random}
    assert len(found) > 190 and max(found) < len(keys)


def test_very_long_strings(spark):
    rng = random.Random(12)
    noise = "".join(rng.choices(secrets.ALPHABET, k=300_000))
    path = "ab-" * 100_000 + "9"
    docs = spark.createDataFrame([(1, noise, None, None), (2, path, None, None)], DOCS)
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in secrets.scan(docs).collect()}
    assert found == {1: [(0, len(noise))], 2: []}


def test_entropy_of_the_best_window(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("aB3_" + "xyz" * (i % 3), k=rng.randint(15, 60))) for i in range(60)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secrets.highest_entropy(F.col("t")).alias("e")).collect()
    for r in found:
        windows = [r.t[i : i + 20] for i in range(len(r.t) - 19)]
        best = max((-sum(n / 20 * log2(n / 20) for n in Counter(w).values()) for w in windows), default=0)
        assert r.e == pytest.approx(best, abs=1e-9)


def test_token_counts_equal_the_tokenizer_and_are_stored_once(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(9)
    parts = ["It's", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "e\u0301", "\u0301", "É", "12", "!?", "<|endoftext|>", "<|startoftext|>x", "漢字", "\U0001F600", "wordy" * 20]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)] + ["same"] * 1200 + [None, "", "many words " * 3000]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    plain = Tokenizer.from_file(file)
    expected = {i: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}
    for part in (rows[:300], rows, rows):
        found = token_counts.count_tokens(spark.createDataFrame(part, DOCS), file, str(tmp_path)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {r[0]: expected[r[0]] for r in part}
        assert len(found) == len(part) and all(r.over_limit == (r.n_tokens > 2048) for r in found)
    stored = spark.read.parquet(str(tmp_path))
    assert stored.count() == stored.select("digest").distinct().count()
    assert token_counts.count_tokens(spark.createDataFrame([], DOCS), file, str(tmp_path / "new")).count() == 0


def test_url_verdicts(spark):
    urls = {
        "https://Example.COM/en/1?x=1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/#a": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?b=/c": ("a.com", "", None, "allow"),
        "http://cheappillsonline.example.org/buy": ("cheappillsonline.example.org", "/buy", None, "block"),
        "http://citylibrary.example.org/books": ("citylibrary.example.org", "/books", None, "allow"),
        "no host": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://" + "ab" * 3000: ("ab" * 3000, "", None, "allow"),
        "http://a\nb/c\nd://e": ("a\nb", "/c\nd://e", None, "allow"),
    }
    rows = [(i, u, "<title>Cheap talk on line</title>" if i % 2 else None, "x") for i, u in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = url_filter.judge_urls(pages, queries.URL_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: urls[u] for i, u, *_ in rows}
    assert len(found) == len(rows)
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_every_labelled_site_gets_its_verdict(spark):
    sites = [(site, verdict) for verdict, group in zip(("block", "allow"), url_filter.built_in_sites()) for site in group]
    sites += [(["spam", "farm"], "block"), (["adult", "x"], "block"), (["blog", "adult", "x"], "block"), (["fast"], "allow"), (["blog"], "allow"), (["server"], "allow")]
    rows = [(i, f"http://www.{'-'.join(site)}.example.org/en/{i}", None, None) for i, (site, _) in enumerate(sites)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {}).collect()}
    assert [(s, found[i]) for i, (s, _) in enumerate(sites)] == sites


def test_labelled_sites_left_out_of_the_weights():
    sites = url_filter.built_in_sites()
    blocked, allowed = url_filter.left_out_scores(*sites)
    for group, scores in enumerate((blocked, allowed)):
        for i in range(0, len(scores), 9):
            others = [s if g != group else s[:i] + s[i + 1 :] for g, s in enumerate(sites)]
            weights = url_filter.word_weights(*others)
            assert scores[i] == pytest.approx(sum(weights.get(w, 0.0) for w in sites[group][i]))
    least = url_filter.least_evidence(blocked, allowed)
    assert sum(s > least for s in blocked) / len(blocked) > 0.9
    assert sum(s <= least for s in allowed) / len(allowed) > 0.9


def test_words_of_page_bodies_keep_host_names_whole(spark):
    body = "<title>Towns</title><style>p{essex:0}</style><script>var es = 'sex'</script><!-- es sex --><p>All of <b>Essex</b> is near</p>"
    rows = [(i, "http://essex.example.org/es/", body, None) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    counts = url_filter.word_counts(pages.select("html"))
    assert {r.piece: r.n for r in counts.collect()} == dict.fromkeys(["towns", "all", "of", "essex", "is", "near"], 20)
    names = spark.createDataFrame([("essex",), ("example",)], "name string")
    words = url_filter.fit(*url_filter.built_in_sites()).words
    assert {tuple(r.parts) for r in url_filter.split_names(names, counts, words).collect()} == {("essex",), ("example",)}


def test_names_are_split_at_the_likeliest_places():
    rng = random.Random(6)
    known = {"a": 5, "ab": 9, "b": 2, "ba": 4, "aab": 3, "bab": 1}
    labelled = Counter({"ab": 2, "bb": 3})
    total = sum(known.values())

    def cost(word):
        share = (known.get(word, 0) / total + labelled[word] / 5) / 2
        return math.log(share) if share else math.log(1 / (total + 5)) - 2.5 * len(word)

    for _ in range(60):
        name = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        cuts = [[i for i in range(1, len(name)) if n >> i - 1 & 1] for n in range(2 ** (len(name) - 1))]
        ways = [[name[a:b] for a, b in zip([0, *c], [*c, len(name)])] for c in cuts]
        found = url_filter.split_name(name, known, total, labelled)
        assert "".join(found) == name
        assert sum(map(cost, found)) == pytest.approx(max(sum(map(cost, way)) for way in ways))


def test_words_run_together_in_paths_and_labelled_tables(spark):
    urls = ["http://a.example.org/onlinecasino/", "http://a.example.org/citylibrary/", "http://a.example.org/goodgarden"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {}).collect()} == {0: "block", 1: "allow", 2: "allow"}
    # Labels made up for this test.
    rows = [("garden good", True), ("Garden-fence", True), ("garden", True), ("casino", False), ("casino online", False), (None, True), ("x", None)]
    sites = spark.createDataFrame(rows, "site string, blocked boolean")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {}, sites).collect()} == {0: "allow", 1: "allow", 2: "block"}
    assert {r.verdict for r in url_filter.judge_urls(pages, {}, sites.limit(0)).collect()} == {"allow"}


def test_overlaps_with_fixed_spans():
    rng = random.Random(9)
    for _ in range(300):
        spans = [(a, 0, "x", a + rng.randint(1, 9)) for a in rng.choices(range(50), k=rng.randint(0, 8))]
        taken = pii._Taken(spans)
        for a in range(50):
            b = a + rng.randint(1, 5)
            assert taken.overlaps(a, b) == any(a < end and start < b for start, _, _, end in spans)


def test_secrets_in_long_texts_keep_their_places(spark):
    rng = random.Random(12)
    made_up = "".join(rng.choices("0123456789abcdef", k=40))
    short = [f"é line {i} {made_up[i % 9:]} token = 'not-a-secret-{i}'" for i in range(40)]
    texts = ["\n".join(short * 30), " ".join(short * 30), "\n" * 9000 + made_up, "x" * 8191 + "\n" + made_up, "a" * 8192 + " " + made_up + "\n"]
    found = secrets.scan(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    for r in found:
        text = texts[r.doc_id]
        expected = [("hex", *m.span()) for m in re.finditer("[0-9a-f]{16,}", text)]
        expected += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
        assert [(s.kind, s.start, s.end) for s in r.known] == sorted(expected, key=lambda s: (s[1], s[0] != "assign"))


def test_output_columns_of_scans(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for query, kinds in ((queries.personal_data, pii.KINDS), (queries.document_secrets, ("assign", "access", "hex"))):
        seen = Counter()
        for r in query(spark, small_dir).collect():
            spans = [(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in r.spans.split(",") if s)]
            assert spans == sorted(spans, key=lambda s: s[1]) and all(0 <= a < b <= len(texts[r.doc_id]) for _, a, b in spans)
            counts = {kind: r[f"n_{kind}"] for kind in kinds}
            assert all(n <= sum(s[0] == kind for s in spans) for kind, n in counts.items())
            if sum(counts.values()) == len(spans):
                assert r.base_sha256 == sha256(r.spans.encode()).hexdigest()
            seen.update(counts)
        assert seen.total() > 20
