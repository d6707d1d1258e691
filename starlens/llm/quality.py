"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the text's words and lines, so the
rules run inside Spark's own engine without user functions and without a
shuffle. A word is a run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.corpus import read_table

GAP = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish, as they stand
#: inside a sentence: text in capitals or with marks on every word has none.
STOP_WORDS = (
    "a an and are as at be but by for from has have he in is it not of on or "
    "that the this to was were which with you "
    "au aux ce dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "auf das dem den der die ein eine im ist mit nicht sich sie und von zu "
    "con del el es las los no por se su una y"
).split()


#: Languages of the stop words, as documents name them.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


class Rule(NamedTuple):
    """A document fails the rule if ``measure`` lies below ``least`` or above ``most``.

    With ``languages`` the rule only holds for documents in one of them.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()


#: A text that fails one of these is rejected whatever the other rules say.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "repeat_ratio", most=0.5),
)

#: Prose has few symbols, some function words and few repeated lines.
RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbol_ratio", most=0.2),
    Rule("stop_words", "stop_word_ratio", least=0.02, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
)


def _failed(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of measures fails, in order."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        low = F.lit(False) if rule.least is None else value < rule.least
        high = F.lit(False) if rule.most is None else value > rule.most
        holds = F.col("language").isin(*rule.languages) if rule.languages else F.lit(True)
        broken.append(F.when(holds & (low | high), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def measure_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
    lang_column: str = "lang",
) -> DataFrame:
    """One row per input row: the id, the measures and the rules it fails.

    Measures: ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (characters among ``#*$%&|<>``); ``n_lines`` (lines with a word) and
    ``n_dup_lines`` (those equal to an earlier one); ``n_repeat_words`` (words
    inside a run of three words that the text has twice or more);
    ``n_stop_words``. Ratios are per word or per line. ``base_failed`` and
    ``failed_rules`` name what the text breaks, ``kept`` is true if neither has
    an entry. A null text counts as empty and fails ``too_short``; a null id is
    kept as it is, and equal rows give equal results.

    Rules about words of a language hold where ``lang_column`` names it (``en``,
    ``EN`` or ``en-GB``); other languages and texts without one, also for lack of
    the column, are judged by the other rules.

    Runs of three words are compared by a 64-bit hash within one text.
    """
    named = F.col(lang_column) if lang_column in docs.columns else F.lit(None)
    text = docs.select(
        F.col(id_column),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.lower(F.regexp_extract(named.cast("string"), "^[A-Za-z]*", 0)).alias("language"),
    )
    # Later steps use each array more than once, which keeps Spark from
    # evaluating it again for every element.
    split = text.select(
        id_column,
        "language",
        F.split("text", GAP, -1).alias("pieces"),
        F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(" \t\n\v\f\r")) != "").alias(
            "lines"
        ),
        F.length("text").alias("n_chars"),
        (F.size(F.split("text", SYMBOL, -1)) - 1).alias("n_symbols"),
    )
    words = split.select(
        "*",
        F.array_remove("pieces", "").alias("words"),
        (F.col("n_chars") - F.size("pieces") + 1).alias("word_chars"),
    )
    runs = words.select(
        "*",
        F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
        ).alias("hashes"),
    )
    # Most texts repeat nothing and need no sort.
    ordered = runs.select(
        "*",
        F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            F.sort_array(
                F.transform("hashes", lambda h, i: F.struct(h.alias("run"), i.alias("at")))
            ),
        ).alias("runs"),
    )
    repeated = ordered.select(
        "*",
        F.sort_array(
            F.transform(
                F.filter(
                    "runs",
                    lambda x, i: (x["run"] == F.get("runs", i - 1)["run"])
                    | (x["run"] == F.get("runs", i + 1)["run"]),
                ),
                lambda x: x["at"],
            )
        ).alias("starts"),
    )
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, at: F.struct(
            (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")
        ),
        lambda a: a["n"],
    )
    counts = repeated.select(
        id_column,
        "language",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    per_word = {
        "mean_word_chars": "word_chars",
        "symbol_ratio": "n_symbols",
        "stop_word_ratio": "n_stop_words",
        "repeat_ratio": "n_repeat_words",
    }
    ratios = counts.withColumns(
        {name: F.coalesce(F.try_divide(c, "n_words"), F.lit(0.0)) for name, c in per_word.items()}
        | {"dup_line_ratio": F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0))}
    )
    judged = ratios.withColumns(
        {"failed_base": _failed(BASE_RULES), "failed_rules": _failed(rules)}
    )
    return judged.withColumns(
        {
            "base_failed": F.size("failed_base") > 0,
            "kept": F.size("failed_base") + F.size("failed_rules") == 0,
        }
    ).drop("language")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every text of ``documents``."""
    return measure_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_stop_words",
        "failed_rules",
    )


def drop_low_quality(
    docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES, lang_column: str = "lang"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text breaks no rule."""
    lang = F.col(lang_column) if lang_column in docs.columns else F.lit(None)
    texts = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"), lang.alias("lang"))
    # The row number keeps the filter where it is: moved below the measures it
    # would contain each of them many times over.
    judged = measure_quality(texts, "row", "text", rules).select(
        "row", "kept", F.monotonically_increasing_id().alias("n")
    )
    return judged.where("kept and n >= 0").select("row.*")
