"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule names a measure of the text and the range a good text keeps to. All measures are
built-in expressions over the row's own text, so a table of any size is judged in one scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"


class Rule(NamedTuple):
    """A text keeps the rule if ``low <= measure <= high``; None leaves a side open.

    A null measure breaks no rule.
    """

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word_chars", 2, 12),
    Rule("symbols_per_word", None, 0.5),
    Rule("upper_share", None, 0.4),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_line_share", None, 0.5),
    Rule("repeated_word_share", None, 0.5),
)

#: Frequent function words of languages written in Latin letters, by language code.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on or that the this to was with you",
    "es": "con de del el en la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du elle en est et il la le les pour que qui sur un une",
    "it": "che con da del della di e gli i il in la le nel non per si sono un una",
    "nl": "aan dat de een en het in is met niet op te van voor zijn",
    "pl": "do i jest na nie o od po się to w z za że",
    "pt": "as com da de do e em na no não o os para por que se um uma",
    "sv": "att av den det en ett för i inte med och om på som till är",
}
#: Letters of other scripts and other languages' texts say nothing about these words.
FOREIGN_LETTERS = r"[\p{L}&&[^\p{IsLatin}]]"


def has_known_stop_words(text: Column, lang: Column) -> Column:
    """Whether STOP_WORDS covers the text: by its language or, without one, by Latin letters only."""
    return F.coalesce(F.lower(lang).isin(list(STOP_WORDS)), ~text.rlike(FOREIGN_LETTERS))


def measures(text: Column, lang: Column) -> list[dict[str, Column]]:
    """Columns to add to a table in turn; each step uses those before it.

    A word is a run without white space, a line counts if it has a word. Repeated words are
    those in any three-word window that the text holds twice or more: windows are sorted,
    equal neighbours give the places, and each place covers three words but for overlaps.
    The share of stop words is null for texts whose stop words are not known.
    """
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    words, lines, places = F.col("words"), F.col("lines"), F.col("places")
    n_words = F.col("n_words")

    def after(array: Column, by: int) -> Column:
        return F.slice(array, by + 1, F.greatest(F.size(array), F.lit(1)))

    def share(count: Column) -> Column:
        return F.when(n_words > 0, count / n_words).otherwise(0.0)

    windows = F.zip_with(
        F.zip_with(words, after(words, 1), lambda a, b: F.concat_ws(" ", a, b)),
        after(words, 2),
        lambda pair, c: F.concat(pair, F.lit(" "), c),
    )
    same = F.zip_with(
        F.col("windows"),
        after(F.col("windows"), 1),
        lambda a, b: F.when(a.window == b.window, F.array(a.place, b.place)),
    )
    covered = F.zip_with(places, after(places, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return [
        {
            "words": F.filter(F.split(text, GAP), lambda w: w != ""),
            "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        },
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_lines": F.size(lines),
            "n_upper": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))),
            "windows": F.sort_array(
                F.filter(
                    F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place"))),
                    lambda w: w.window.isNotNull(),
                )
            ),
        },
        {"places": F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))},
        {"n_repeat_words": F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long")},
        {
            "mean_word_chars": share(F.col("word_chars")),
            "symbols_per_word": share(F.col("n_symbols")),
            "upper_share": F.when(F.col("word_chars") > 0, F.col("n_upper") / F.col("word_chars")).otherwise(0.0),
            "stop_word_share": F.when(has_known_stop_words(text, lang), share(F.col("n_stop_words"))),
            "repeated_line_share": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / F.col("n_lines")).otherwise(0.0),
            "repeated_word_share": share(F.col("n_repeat_words")),
        },
    ]


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The measures of the rules that a text breaks, as one array expression."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        below = value < rule.low if rule.low is not None else F.lit(False)
        above = value > rule.high if rule.high is not None else F.lit(False)
        broken.append(F.when(below | above, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each row of ``docs``: counts, the rules it breaks, and whether it is kept.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, broken,
    kept); ``docs`` needs ``doc_id`` and ``text``, and may give each text's language code in
    ``lang``; other columns are ignored. A null or empty text has no words and so breaks the
    length rule. Repeated rows are judged alike, null ids stay null, an empty table gives no rows.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    judged = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    for columns in measures(F.col("text"), F.col("lang")):
        judged = judged.withColumns(columns)
    return judged.withColumn("broken", compile_rules(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "broken", (F.size("broken") == 0).alias("kept"),
    )
