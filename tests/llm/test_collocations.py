import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import collocations
from clickpulse.llm.phrase_trie import PhraseTrie, as_bytes


def expected_collocations(rows, top, min_count):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= found[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "é", "中文", "x" * 5000, "rare"]
    rows = [("en", None), (None, "no language here, no language here"), ("en", ""), ("de", " \t ")]
    for _ in range(300):
        text = "".join(rng.choice(words[:9] if rng.random() < 0.99 else words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(30))
        rows.append((rng.choice(["en", "en", "de", None]), text + "in the middle of nowhere"))
    return [*rows, rows[5], rows[5]]


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = made_up_texts()
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, word string, a int").repartition(3)
    for top, min_count, slice_bytes in ((2000, 2, 2_000_000), (5, 20, 3_000)):
        monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
        found = collocations.collocations(documents, top, min_count)
        assert sorted(map(tuple, found.collect())) == expected_collocations(rows, top, min_count)
    assert collocations.collocations(documents.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    rows = [(3 * 10**9, 10**13, 4 * 10**9, 5 * 10**9), (10**12 + 1, 10**15 + 7, 10**12 + 3, 10**13 + 9), (100, 10**6, 100, 100)]
    found = spark.createDataFrame(rows, "a bigint, n bigint, l bigint, r bigint").select(collocations.score(*map(F.col, "anlr")))
    assert [r[0] for r in found.collect()] == [1000 * a * n // (left * right) for a, n, left, right in rows]


def test_trie_bursts_and_spills():
    rng = np.random.default_rng(1)
    for length in (2, 3, 5):
        trie, runs, total = PhraseTrie(capacity=200, container=10), [], Counter()
        for _ in range(40):
            batch = (rng.random((50, length)) ** 3 * 12).astype(np.uint64)
            total.update(as_bytes(batch))
            trie.add(batch)
            if trie.full():
                runs.append(list(trie.spill()))
                assert trie.size <= 100 or length == 2
        runs.append(list(trie.drain()))
        merged = Counter()
        for run in runs:
            for keys, counts in run:
                for key, count in zip(keys, counts, strict=True):
                    merged[key] += count
        assert merged == total and trie.size == 0 and (len(runs) > 2 or length == 2)
        last = [key for keys, _ in runs[-1] for key in keys]
        assert last == sorted(last)
