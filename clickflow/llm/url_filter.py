"""URL filters: fixed rules first, then the words that host and path are made of.

Host names and paths run words together. A unigram model splits them at the most
likely places, and a multinomial naive Bayes model trained on labelled site names
scores the words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.tables import likely_in, lookup, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 24
ALLOWED_COST = 3

# Words of site names and paths that a crawl should leave out, and of ordinary ones,
# for crawls without labelled sites of their own.
BLOCKED_SITES = """
casino win bonus|online casino slots|free bets today|sports bets odds|poker jackpot win|lucky spin casino
live casino poker|free spin slots|bets bonus odds|jackpot slots casino|online poker bonus|roulette casino win
free bets bonus|free betting tips|betting odds tips|online betting bonus|sports betting casino|lucky jackpot slots|blackjack poker casino|roulette spin win
cheap pills online|buy pills pharmacy|discount viagra meds|weight loss pills|cheap meds store
buy viagra online|cheap viagra pills|discount pills pharmacy|buy cheap meds|diet pills discount|cialis viagra pharmacy
cheap cialis pills|weight loss diet|online meds pharmacy
adult x videos|adult cams live|xxx porn tube|hot sex chat|nude girls cams|escort dating adult
free porn videos|xxx adult tube|sex cams live|hot nude girls|porn sex videos|adult sex dating
escort girls hot|xxx sex tube|adult porn x|live sex chat|nude cams chat|hot escort dating
ads track pixel|ad server click|track click ads|popup ads network|banner ads tracker
ad click tracker|popup banner ad|ads pixel server|ad track pixel|click banner ads|popup ad server|ad network tracker
spam farm links|link farm seo|cheap backlinks seo|spam mail blast|fake watches replica
buy backlinks links|spam link farm|seo spam backlinks|mail spam blast|replica watches cheap|fake replica bags
buy replica watches|fake bags cheap|seo links farm
payday loan fast|easy loan cash|free money win|crack serial keygen|torrent warez crack
adult blog|casino blog bonus|viagra blog|spam blog links|porn blog|payday loan blog|casino news bonus|replica shop|pills shop
replica handbags|luxury replica bags|designer replica watches|replica handbags shop
fast cash loan|payday cash easy|easy money fast|payday loan money|warez serial crack|keygen crack torrent|warez keygen serial
"""
ALLOWED_SITES = """
city library books|public library archive|university science news|school lessons maths|history museum art
city museum history|school library books|university research library|science lessons school|art history books|city archive history
maths science course|university course research|public school lessons|museum art gallery
weather news today|local news paper|travel guide maps|garden plants tips|cooking recipes kitchen
local weather today|city travel guide|news paper archive|city maps guide|garden guide plants|kitchen recipes tips
cooking tips kitchen|live weather maps|cheap travel tips|live news today
open source code|software docs help|developer blog code|computer science course|data research papers
open data source|software developer blog|code docs help|computer software help|science research papers|developer docs source
open research data|computer code course|mail server software|network computer help
health advice clinic|hospital patient help|family doctor advice|sports club results|football team news
family health clinic|doctor patient advice|hospital clinic doctor|football club results|sports team news|local sports club
sex health advice|family hospital health|football results today|team sports results
music review blog|film review magazine|photo gallery art|free online course|shop furniture home
film music magazine|photo art magazine|book review blog|home garden shop|online music shop|free photo gallery
film blog review|buy books online|furniture shop kitchen|free books online
bank account help|government public service|law advice office|mail order books|bird watching club
bank service office|government law office|public law advice|government data service|bird photo club|home loan bank
online bank account|mail office service|garden bird watching|local government office
race track club|track results|fast food recipes|fast code|useful links|links help|web server docs|server code
click here help|click guide|hot weather|hot food recipes|watches clocks museum|watches shop|serial story magazine
farm shop food|farm animals|live music|live results|money advice|easy recipes|easy maths lessons|maths x|x science
video chat help|chat help|girls school|girls football|diet health advice|network news|spin science|win results
blog|news|shop|mail|online|travel blog|city blog|garden blog|science blog|family blog|book shop|museum shop
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s:.*?)://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/en/``, that fits host and path; else NULL.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, start = rule.partition("/")
        inside = (host == site) | host.endswith(f".{site}")
        fits.append(F.when(inside & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


@dataclass(frozen=True)
class SiteModel:
    """What labelled sites say about words."""

    words: Counter[str]  # how often each word stands in their names; single letters would break up unknown names
    weights: dict[str, float]  # how much likelier each word is in a blocked than in an allowed site, as log odds
    least_evidence: float  # the log odds above which a site is blocked


def judge_urls(
    pages: DataFrame, rules: dict[str, str], sites: DataFrame | None = None, most_sites: int = 100_000
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    ``rules`` maps a rule to ``allow`` or ``block``. Where none fits, the score
    decides: how far the log odds that host and path belong to a blocked site
    exceed the least evidence, NULL for ruled URLs. Words unknown to the labelled
    sites say nothing, so a URL without known words, an empty or a missing one is
    allowed. Repeated rows are judged alike.

    ``sites`` are labelled sites: ``site``, the words of its name with anything
    but letters between them, and ``blocked``. The model learns from at most
    ``most_sites`` of them, picked by hash. Without a table it learns from a
    short list of its own.
    """
    model = fit(*(built_in_sites() if sites is None else read_sites(sites, most_sites)))
    host, path = split_url(F.col("url"))
    urls = store(pages.select("page_id", host.alias("host"), path.alias("path")), "urls")
    counts = store(word_counts(pages.select("html")), "word_counts")
    scores = store(text_scores(urls.select(F.explode(F.array("host", "path")).alias("text")).distinct(), counts, model), "scores")
    scored = urls
    for part in ("host", "path"):
        scored = lookup(scored, scores.select(F.col("text").alias(part), F.col("score").alias(f"{part}_score")), part, "page_id")
    score = F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0)) - model.least_evidence
    verdict = F.lit(None).cast("string")
    for name, effect in rules.items():
        verdict = F.when(F.col("rule") == name, effect).otherwise(verdict)
    return (
        scored.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("score", F.when(F.col("rule").isNull(), score))
        .select("page_id", "host", "path", "rule",
                F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
    )


def words_of(column: str) -> Column:
    return F.regexp_extract_all(F.translate(column, UPPER, LOWER), F.lit("[a-z]+"), F.lit(0))


def page_text(html: Column) -> Column:
    """The text of a page, title included, without tags, comments, scripts and styles."""
    hidden = r"(?i)<!--(?s:.*?)(?:-->|\z)|<(script|style)\b(?s:.*?)(?:</\1\s*>|\z)"
    return F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " "), "<[^<>]*+>", " ")


def word_counts(html: DataFrame) -> DataFrame:
    """How often each word stands in page texts: ``piece`` and ``n``. URLs are left out, as they run words together."""
    texts = html.select(page_text(F.col("html")).alias("t"))
    return texts.select(F.explode(words_of("t")).alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))


def text_scores(texts: DataFrame, counts: DataFrame, model: SiteModel) -> DataFrame:
    """``text`` and its ``score``, the summed weights of its words, for each text where words have any."""
    names = texts.select("text", F.explode(words_of("text")).alias("name"))

    def holds_labelled(names: pd.Series) -> pd.Series:
        return pd.Series([
            any(name[i : i + n] in model.weights for n in lengths for i in range(len(name) - n + 1)) for name in names
        ], dtype=bool)

    def weigh(parts: pd.Series) -> pd.Series:
        return pd.Series([sum(model.weights.get(part, 0.0) for part in name) for name in parts], dtype=float)

    lengths = sorted({len(word) for word in model.weights})
    # A name that holds no labelled word scores nothing, however it is split.
    telling = names.select("name").distinct().where(F.pandas_udf(holds_labelled, "boolean")("name"))
    weighed = store(
        split_names(telling, counts, model.words)
        .select("name", F.pandas_udf(weigh, "double")("parts").alias("weight")).where("weight != 0"),
        "name_weights",
    )
    return lookup(likely_in(names, weighed, "name"), weighed, "name", "text").where("weight IS NOT NULL").groupBy("text").agg(
        F.sum("weight").alias("score")
    )


def split_names(names: DataFrame, counts: DataFrame, labelled: Counter) -> DataFrame:
    """Each distinct ``name`` with its most likely words, ``parts``.

    Only words that are part of a name are brought to it, so that the list of
    all words is never sent anywhere as a whole.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    pieces = names.select(
        "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    ).select(
        "name", F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.length("name") - F.col("start") + 1, F.lit(LONGEST_WORD))),
            lambda n: F.substring("name", F.col("start"), n),
        )).alias("piece"),
    ).distinct()
    listed = pieces.join(counts, "piece", "left").groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("piece", "n")))).alias("known")
    )

    def segment(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, dict(k), total, labelled) for n, k in zip(names, known)])

    return listed.select("name", F.pandas_udf(segment, "array<string>")("name", "known").alias("parts"))


def split_name(name: str, known: dict[str, int], total: int, labelled: Counter) -> list[str]:
    """The most likely words of a name, by Viterbi over its places.

    A word's probability is the mean of its shares in the counted and in the
    labelled words. An unknown word gets less with each letter, so that it is
    only used where nothing else fits.
    """
    size = labelled.total() or 1
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            share = (known.get(word, 0) / total + labelled[word] / size) / 2
            cost = log(share) if share else log(1 / (total + size)) - 2.5 * len(word)
            options.append((best[start][0] + cost, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def built_in_sites() -> tuple[list[list[str]], list[list[str]]]:
    """The words of each blocked and of each allowed site of the short list."""
    blocked, allowed = ([name.split() for line in sites.split("\n") for name in line.split("|") if name]
                        for sites in (BLOCKED_SITES, ALLOWED_SITES))
    return blocked, allowed


def read_sites(sites: DataFrame, most_sites: int) -> tuple[list[list[str]], list[list[str]]]:
    """The words of each blocked and of each allowed site of a table; rows without a name or a label are left out."""
    labelled = sites.where("site IS NOT NULL AND blocked IS NOT NULL").select("site", "blocked")
    rows = labelled.orderBy(F.xxhash64("site"), "site", "blocked").limit(most_sites).collect()
    named = [(re.findall("[a-z]+", row.site.lower()), row.blocked) for row in rows]
    return [words for words, blocked in named if blocked], [words for words, blocked in named if not blocked]


def fit(blocked: list[list[str]], allowed: list[list[str]]) -> SiteModel:
    words = Counter(word for site in blocked + allowed for word in site if len(word) > 1)
    return SiteModel(words, word_weights(blocked, allowed), least_evidence(*left_out_scores(blocked, allowed)))


def word_weights(blocked: list[list[str]], allowed: list[list[str]]) -> dict[str, float]:
    """Log of how much likelier each labelled word is in blocked than in allowed sites."""
    bad, good = (Counter(word for site in sites for word in site) for sites in (blocked, allowed))
    words = sorted(bad | good)
    sizes = bad.total() + len(words), good.total() + len(words)
    return {w: log((bad[w] + 1) / sizes[0]) - log((good[w] + 1) / sizes[1]) for w in words}


def left_out_scores(blocked: list[list[str]], allowed: list[list[str]]) -> tuple[list[float], list[float]]:
    """The log odds of each blocked and each allowed site under the weights of all other sites."""
    bad, good = (Counter(word for site in sites for word in site) for sites in (blocked, allowed))
    n_bad, n_good, n_words = bad.total(), good.total(), len(bad | good)

    def score(site: list[str], own: Counter, other: Counter, n_own: int, n_other: int) -> float:
        """Log odds for the site's own label, its words taken out of the counts."""
        here = Counter(site)
        known = [w for w in site if own[w] + other[w] > here[w]]
        left = n_words - len(here.keys() - set(known))
        sizes = n_own - len(site) + left, n_other + left
        return sum(log((own[w] - here[w] + 1) / sizes[0]) - log((other[w] + 1) / sizes[1]) for w in known)

    return (
        [score(site, bad, good, n_bad, n_good) for site in blocked],
        [-score(site, good, bad, n_good, n_bad) for site in allowed],
    )


def least_evidence(blocked: list[float], allowed: list[float]) -> float:
    """The log odds above which a site is blocked, from those of labelled sites left out of the weights.

    Of all thresholds from 0 up, so that a site without known words is allowed,
    it is in the middle of the lowest range that judges these sites best. As most
    sites are ordinary ones, blocking one of them counts as ``ALLOWED_COST``
    blocked sites let through.
    """
    steps = sorted({0.0, *(s for s in blocked + allowed if s > 0)})
    bad, good = sorted(blocked), sorted(allowed)
    wrong = [bisect_right(bad, t) + ALLOWED_COST * (len(good) - bisect_right(good, t)) for t in steps]
    best = wrong.index(min(wrong))
    return (steps[best] + steps[min(best + 1, len(steps) - 1)]) / 2
