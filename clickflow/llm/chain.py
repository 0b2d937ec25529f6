"""A small linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

LABELS = ("O", "B-email", "B-ip", "B-card", "I-card", "B-phone", "I-phone")
STEPS = 120
BATCH_WORDS = 1 << 16  # words, padding included, that are decoded at once

# Labelled lines: personal data stands in {kind:...}. All of it is invented or reserved for tests.
LABELLED = """
call me on {phone:020 7946 0958} after six
phone {phone:(017) 555-0142} or write to {email:ann.lee@mail.example.com}
tel {phone:555-0199} ask for the office
my number is {phone:+44 20 7946 0018} thanks
reach us at {phone:+1 (212) 555-0147} any day
fax {phone:0171 555 0123} for orders
mobile {phone:07700 900123} only evenings
{phone:212-555-0175} is the desk
contact {phone:(030) 555 0182} in the morning
write to {email:bob_99@post.example.org} soon
mail {email:info@shop.example.net} for help
send it to {email:x.y+z@a1.example.com} today
from {email:kim@example.org} to {email:lou.77@mail3.example.com}
the host {ip:192.0.2.17} was down
login from {ip:198.51.100.4} at night
{ip:203.0.113.200} and {ip:10.0.0.1} answered
card {card:4000 0000 0000 0002} was charged
paid with {card:4000000000000002} in may
visa {card:5105-1051-0510-5100} expired
the card {card:4000 0025 0000 3155} was used
declined for {card:5200 8282 8282 8210} again
number {card:3782 822463 10005} on file
version 4.0 of the licence
licensed under version 2.0 of it
chapter 3 on page 117 of 240
in 1999 and 2004 the town grew
on 2024-05-17 at 10:30 we met
from 12/03/2021 to 15/04/2021 only
it cost 1,299.00 or 15.50 each
about 3.5 million people in 12 towns
order 10045872 was sent on monday
invoice 2023-000417 is open
item 7781-22 in row 14
isbn 978-3-16-148410-0 in print
build 1.2.3 fixes 14 bugs
section 4.2.1 and table 7
room 204 on floor 2
score 3-1 in 90 minutes
the key 9f86d081884c7d65 is old
token = 2abc3ff2ca8fb1e4c565a0eb63815530
sku 55120 and 55121 are sold
follow @ann_lee and @bob for news
20 30 40 50 60 points
between 100 and 200 of 500 units
the law of 1881 and the act of 1902
at 51.5074 and 0.1278 degrees
"""


@dataclass
class Chain:
    """Weights of a word's features for each label, and of each label after another."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, sentences: Sequence[list[list[str]]]) -> np.ndarray:
        """Score of each label for each word; sentences are filled up with rows of 0."""
        longest = max(map(len, sentences))
        out = np.zeros((len(sentences), longest, len(LABELS)))
        for s, sentence in enumerate(sentences):
            for w, names in enumerate(sentence):
                known = [self.features[n] for n in names if n in self.features]
                out[s, w] = self.weights[known].sum(axis=0)
        return out

    def decode(self, sentences: Sequence[list[list[str]]], words: int = BATCH_WORDS) -> list[list[str]]:
        """The best labels of each sentence, by Viterbi over batches of like length."""
        labels: list[list[str]] = [[] for _ in sentences]
        for part in _batches(list(map(len, sentences)), words):
            scores = self.scores([sentences[i] for i in part])
            best, came = scores[:, 0], []
            tops = [best]
            for w in range(1, scores.shape[1]):
                reach = best[:, :, None] + self.steps
                came.append(reach.argmax(axis=1))
                best = reach.max(axis=1) + scores[:, w]
                tops.append(best)
            for row, i in enumerate(part):
                last = len(sentences[i]) - 1
                path = [int(tops[last][row].argmax())]
                for w in range(last - 1, -1, -1):
                    path.append(int(came[w][row, path[-1]]))
                labels[i] = [LABELS[p] for p in reversed(path)]
        return labels


def _batches(lengths: list[int], words: int) -> Iterator[list[int]]:
    """Places of the sentences, like lengths together; only a sentence alone may exceed ``words``."""
    part: list[int] = []
    for i in sorted((i for i, n in enumerate(lengths) if n), key=lengths.__getitem__):
        if part and (len(part) + 1) * lengths[i] > words:
            yield part
            part = []
        part.append(i)
    if part:
        yield part


def shapes(words: list[str]) -> list[list[str]]:
    """Features of each word: its shape in full and in short, and its neighbours'."""
    full = [re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", w[:64])) for w in words]
    short = [re.sub(r"9+", "9", f) for f in full]
    around = ["<", *short, ">"]
    before = ["<", *(w.lower() for w in words)]
    return [
        ["any", f"full {f}", f"short {s}", f"digits {min(f.count('9'), 20)}", f"before {around[i]} {s}",
         f"after {s} {around[i + 2]}", f"word before {before[i]}"]
        for i, (f, s) in enumerate(zip(full, short))
    ]


def labelled_sentences() -> list[tuple[list[str], list[str]]]:
    out = []
    for line in LABELLED.strip().splitlines():
        words, labels = [], []
        for kind, inside, outside in re.findall(r"\{(\w+):([^}]*)\}|([^\s{}]+)", line):
            new = inside.split() or [outside]
            words += new
            labels += [f"{'I' if i else 'B'}-{kind}" if kind else "O" for i in range(len(new))]
        out.append((words, labels))
    return out


@lru_cache(maxsize=1)
def trained() -> Chain:
    return fit(labelled_sentences())


def fit(sentences: list[tuple[list[str], list[str]]], rate: float = 0.2, decay: float = 0.01) -> Chain:
    """Raise the likelihood of the given labels by gradient steps.

    The gradient of a weight is how often the labelled table uses it less how
    often the model expects to, which sums over all labellings forwards and
    backwards along the sentence give.
    """
    inputs = [shapes(words) for words, _ in sentences]
    names = sorted({n for s in inputs for word in s for n in word})
    chain = Chain({n: i for i, n in enumerate(names)}, np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS),) * 2))
    numbers = [[[chain.features[n] for n in word] for word in s] for s in inputs]
    gold = [[LABELS.index(label) for label in labels] for _, labels in sentences]
    for _ in range(STEPS):
        pull, step_pull = -decay * chain.weights, -decay * chain.steps
        for words, labels in zip(numbers, gold):
            scores = np.array([chain.weights[w].sum(axis=0) for w in words])
            shares, step_shares = _expected(scores, chain.steps)
            shares = np.eye(len(LABELS))[labels] - shares
            for word, share in zip(words, shares):
                pull[word] += share
            np.add.at(step_pull, (labels[:-1], labels[1:]), 1)
            step_pull -= step_shares
        chain.weights += rate * pull / np.sqrt(len(sentences))
        chain.steps += rate * step_pull / np.sqrt(len(sentences))
    return chain


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and summed ones of each pair of labels in a row."""
    forward, backward = [scores[0]], [np.zeros(len(LABELS))]
    for word in scores[1:]:
        forward.append(word + np.logaddexp.reduce(forward[-1][:, None] + steps, axis=0))
    for word in scores[:0:-1]:
        backward.append(np.logaddexp.reduce(steps + word + backward[-1], axis=1))
    ahead, behind = np.array(forward), np.array(backward[::-1])
    whole = np.logaddexp.reduce(ahead[-1])
    pairs = ahead[:-1, :, None] + steps + (scores + behind)[1:, None, :] - whole
    return np.exp(ahead + behind - whole), np.exp(pairs).sum(axis=0)
