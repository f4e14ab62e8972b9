"""Line rules against plain Python over small texts made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelmart.llm import line_rules

WORDS = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    words = re.findall(WORDS, text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORDS, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b c d e f g h", "x " * 9, "a\x85b c　d\x1ce", "a\n\n a\na\r\na\n", "𝒳é 日本 ||| $5", "w v " * 4000]
    texts += [rng.choice(" \n").join(rng.choice("ab|") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, Kept string")
    got = line_rules.clean_lines(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [plain_measures(t) for t in texts]
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert line_rules.clean_lines(docs.limit(0)).collect() == []


def test_each_rule_takes_its_lines(spark):
    prose = "The harvest was late this year, and most of the growers along the river waited for dry weather."
    lines = {
        prose: None, "A short heading": None, "« Où vas-tu ? » demanda-t-elle, sans attendre la réponse de son frère qui dormait.": None,
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "Home | Products | Prices | Contact us": "navigation",
        "BUY!! NOW!! CHEAP!! WATCHES!! HERE!!": "punctuation",
        prose[:-1]: "punctuation",
    }
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    fault = line_rules.line_fault(F.col("line"), F.regexp_count("line", F.lit(WORDS)))
    assert {r.line: r.fault for r in rows.select("line", fault.alias("fault")).collect()} == lines


def test_documents_are_judged_by_what_their_lines_lost(spark):
    prose = "Rain fell on the hills all night, and by the morning both of the old bridges had been closed to traffic."
    menu = "Home | News | Sport | Weather | Travel | Help | Login | Cart"
    others = "Maps | Photos | Films | Books | Games | Shop\nDeutsch | English | Polski | Suomi | Norsk"
    rows = [(1, f"{prose}\n{menu}"), (2, f"{prose}\n{menu}\n{others}"), (3, "Too short.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in line_rules.clean_lines(docs).collect()}
    assert got[1].kept and got[1].clean_text == prose and got[1].n_lost_words == 15
    assert not got[2].kept and not got[2].base_failed
    assert not got[3].kept and got[3].base_failed
