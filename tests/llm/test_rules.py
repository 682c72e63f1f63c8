import random
import re
from collections import Counter

from clickpulse.llm import rule_ledger as R

# Made-up junk and prose for the rules.
ODD = ["a b c a b c", "a a a a", "x y z\nx y z\n\n \nq", "*** $$ | <b>", "LOUD!! WORDS!! HERE!!", "\x0b a\x0cb\rc  ", "a\xa0b c",
       " ".join(f"word{i}" for i in range(60)), "one two three four " * 30, "Wort. " * 70, "\n".join(["the same line"] * 40)]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_brute_force(spark, texts, nothing):
    rows = [(i, t, 7) for i, t in enumerate([*texts, *ODD])]
    ledger = R.rule_ledger(spark.createDataFrame(rows, "doc_id bigint, text string, n_words int"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc_id: r for r in ledger.collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        expected = brute_force(text)
        assert tuple(found[i][n] for n in names) == expected, text
        n, repeated = expected[0], expected[4]
        base = n < 50 or 100 * repeated > 50 * n
        assert bool(found[i].failed & R.rule_mask(R.POLICIES["base"])) == base
    assert R.rule_ledger(nothing).count() == 0


def test_policies_and_ablation(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose + " " + "*** " * 40, prose.upper(), "short", "SHORT", None]
    ledger = R.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    kept = {r.doc_id for r in ledger.where(R.passes(ledger.failed, "v1")).collect()}
    assert kept == {0}
    assert {r.doc_id for r in ledger.where(R.passes(ledger.failed, "base")).collect()} == {0, 2} | ({1} if brute_force(texts[1])[4] <= 50 else set())
    rules = {r.rule: (r.n_failed, r.n_only) for r in R.ablation(ledger, "v1").collect()}
    assert rules["few_words"] == (3, 2) and rules["capitals"] == (2, 1) and rules["symbols"] == (1, 1)


def test_scripts_without_spaces_are_judged_by_letters(spark):
    rng = random.Random(7)
    prose = lambda letters: "".join("".join(rng.choices(letters, k=12)) + "。" for _ in range(60))
    rows = [(0, prose("天地玄黃宇宙洪荒日月盈昃辰宿列張")), (1, prose("กขคงจฉชซญดตถทธนบปผพ")), (2, "天地玄黃。"), (3, "aGVsbG8x" * 400), (4, " ".join(f"word{i}" for i in range(60)))]
    ledger = R.rule_ledger(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in ledger.where(R.passes(ledger.failed, "any_script")).collect()} == {0, 1, 4}
    assert {r.doc_id for r in ledger.where(R.passes(ledger.failed, "v1")).collect()} == {4}


def test_plan_has_no_python(spark, documents):
    plan = R.rule_ledger(documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.replace("Exchange RoundRobin", "")
