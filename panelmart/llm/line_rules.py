"""Quality rules that clean a text line by line and then judge what is left, in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.llm.common import WORD_PATTERN

#: White space between words: space and the five ASCII control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: Characters that markup, tables and menus are full of and prose is not.
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that counts as repeated when the text has it again.
WINDOW = 8
#: Ends of sentences and of what may follow them, in several scripts.
SENTENCE_END = r"""[.!?:;…。！？]["'’”»)\]*_]*[\x20\x09-\x0D]*$"""
#: How words end that prose does not have: emphasis without end (READ!!, sale***).
NOISY_END = r"(?:[!?]{2,}|[#*$%&<>]{2,})(?![^\x20\x09-\x0D])"
#: What menus put between their entries: one such mark as a word. It comes first, so that few places need a look around.
MENU_MARK = r"[|»›•·>/](?<![^\x20\x09-\x0D].)(?![^\x20\x09-\x0D])"
#: Phrases of notices that stand beside a text on many pages.
NOTICES = (
    "all rights reserved", "licensed under", "terms of service", "terms of use", "privacy policy", "cookie policy",
    "use of cookies", "uses cookies", "enable javascript", "subscribe to our newsletter", "sign up for our newsletter",
    "click here", "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line goes when it is a notice of at most ``notice_words`` words, when more than ``menu_marks``
    of its words are menu marks or more than ``noisy_words`` are noisy, or when it has more than
    ``heading_words`` words and no end of a sentence. A document goes when it has fewer than ``least_words``
    words, when more than ``repeated`` of them lie in repeated windows, or when more than ``lost`` of its
    words lie in lines that went. Shares are in hundredths.
    """

    notice_words: int = 40
    menu_marks: int = 10
    noisy_words: int = 20
    heading_words: int = 12
    least_words: int = 20
    repeated: int = 30
    lost: int = 50


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words (a power of two) that occurs twice or more, the first included.

    Windows are compared by 64-bit hashes within one text, each made from those of its halves. Sorting them with
    their places brings equal ones together, so the work grows as n log n however often a text repeats itself.
    """
    def covered(ordered: Column) -> Column:
        same = lambda window_hash, k: F.coalesce(F.get(ordered, k)["h"] == window_hash, F.lit(False))
        again = F.filter(ordered, lambda x, k: same(x["h"], k - 1) | same(x["h"], k + 1))
        return _let(F.sort_array(F.transform(again, lambda x: x["at"])), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(ordered, covered))

    def doubled(hashes: Column, width: int) -> Column:
        if width == window:  # the last ones reach beyond the text
            return _let(F.slice(hashes, 1, F.size(hashes) - (window - 1)), counted)
        return _let(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + width))), lambda x: doubled(x, 2 * width))

    # One window has no other to equal; a text without one has none.
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: doubled(hashes, 1)))


def line_fault(line: Column, words: Column, rules: LineRules = LineRules()) -> Column:
    """Why a line of so many ``words`` goes: ``boilerplate``, ``navigation`` or ``punctuation``; null for one that stays."""
    share = lambda pattern, limit: F.regexp_count(line, F.lit(pattern)) * 100 > words * limit
    notice = _let(F.lower(line), lambda low: reduce(Column.__or__, [low.contains(n) for n in NOTICES]))
    return (F.when((words <= rules.notice_words) & notice, "boilerplate")
            .when(share(MENU_MARK, rules.menu_marks), "navigation")
            .when(share(NOISY_END, rules.noisy_words), "punctuation")
            .when((words > rules.heading_words) & ~line.rlike(SENTENCE_END), "punctuation"))


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """``docs`` with the text that is left of each document, what was measured, and whether to keep it.

    Lines are judged first (:func:`line_fault`), and a document then by how many of its words lay in
    lines that went. Added columns: ``clean_text`` (the lines that stay), ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``,
    ``n_lost_words``, ``base_failed`` (too short or too repetitive, before any line is judged) and ``kept``.

    A null text counts as an empty one and is not kept. Every row is judged by itself, so repeated rows and ids
    change nothing, and an empty table gives an empty result. Columns of ``docs`` named like an added one are
    replaced. Nothing is shuffled: each text is read, measured and cleaned where it lies.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    added = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]
    kept_columns = [c for c in docs.columns if c.lower() not in (*added, "base_failed", "kept")]

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"))

    def by_line(lines: Column) -> Column:
        left = F.filter(lines, lambda x: line_fault(x["line"], x["n"], rules).isNull())
        return _let(left, lambda left: F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.array_join(left["line"], "\n").alias("clean_text"),
            F.aggregate(left["n"], F.lit(0), lambda a, b: a + b).cast("long").alias("n_left")))

    counted = F.transform(F.split(whole, "\n"), lambda x: F.struct(x.alias("line"), F.regexp_count(x, F.lit(WORD_PATTERN)).alias("n")))
    lines = F.filter(counted, lambda x: x["n"] > 0)
    measured = docs.select(
        *[F.col(f"`{c}`") for c in kept_columns],
        F.struct(_let(words_of(whole), measures).alias("words"), _let(lines, by_line).alias("lines"),
                 F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols")).alias("_measured"))
    m = F.col("_measured")
    values = {"clean_text": m["lines"]["clean_text"], "n_words": m["words"]["n_words"], "word_chars": m["words"]["word_chars"],
              "n_symbols": m["n_symbols"], "n_dup_lines": m["lines"]["n_dup_lines"], "n_repeat_words": m["words"]["n_repeat_words"],
              "n_lost_words": m["words"]["n_words"] - m["lines"]["n_left"]}
    judged = measured.select(*[F.col(f"`{c}`") for c in kept_columns], *[values[c].alias(c) for c in added])
    failed = (F.col("n_words") < rules.least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * rules.repeated)
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_lost_words") * 100 <= F.col("n_words") * rules.lost))
