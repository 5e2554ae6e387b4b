"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter

from orderpulse.llm import collocations as C
from pyspark.sql import functions as F


def plain_collocations(rows, min_count, max_words, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    inner = {
        (lang, words[i:j]) for (lang, words), a in frequent.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and a >= counts[lang, words[i:j]]
    }
    found = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in inner:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], totals[lang]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(phrases)[:top], 1)
    }


# Made-up texts: repeated words, overlaps, odd blanks and letters, ties and a phrase that only occurs in a longer one.
TEXTS = [
    ("New York city, new york CITY!", "en"), ("new\tyork  city new york", "en"), (None, "en"), ("", None),
    ("a a a a a. a a", "en"), ("É été é été", "fr"), ("é été\x0bé été", "fr"), ("...,,,", "fr"), ("x", None),
    ("to be or not to be or not to be", None), ("to be or not to be", None), ("to be or not to be", None),
    ("the end", "en"), ("the end", "en"), ("the end the\x00end", ""), ("the end" * 3000, "en"),
    (" ".join(["red green blue"] * 500), "de"), ("green blue", "de"),
]


def _check(spark, rows, top=2000):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3).withColumn("phrase", F.lit(1))
    got = {tuple(r) for r in C.collocations(docs, min_count=3, top=top).collect()}
    assert got == plain_collocations(rows, 3, 5, top)


def test_equals_a_plain_count(spark):
    _check(spark, TEXTS)


def test_small_parts_and_a_short_ranking(spark, monkeypatch):
    monkeypatch.setattr(C, "RANKED_APART", 4)
    _check(spark, TEXTS * 2, top=3)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits(spark):
    counts = [("en", "a b", 4 * 10**14, 2), ("en", "a", 6 * 10**14, 1), ("en", "b", 5 * 10**14, 1)]
    phrases = spark.createDataFrame(counts, "lang string, phrase string, occurrences bigint, words int")
    totals = spark.createDataFrame([("en", 9 * 10**16 + 1)], "lang string, total bigint")
    expected = 1000 * 4 * 10**14 * (9 * 10**16 + 1) // (6 * 10**14 * 5 * 10**14)
    assert C.scored_phrases(phrases, totals).first()["score"] == expected
