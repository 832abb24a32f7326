"""Score document quality with weak supervision. All per-document logic uses built-in DataFrame functions.

Rules act as labeling functions: they vote good or bad, or abstain, based on simple text signals. A label model fitted
on the whole corpus estimates each rule's reliability and converts a document's votes into the probability that it is
good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from stockyard.functions.arrays import total
from stockyard.functions.evaluation import bind
from stockyard.llm import label_model
from stockyard.llm.documents import WHITESPACE_CHARS, WORD_PATTERN, words
from stockyard.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from stockyard.session import materialize

REPEAT_WINDOW = 8
# The label model is fitted on one count per vote pattern, and n rules can produce 3**n patterns.
MAX_RULES = 12

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this are from
    der die das und den von zu mit ist im nicht ein eine auf für des sich
    le la les de et un une du en que qui est pour dans sur par au avec
    el los las y del se por con una para es no al lo
""".split()

# A plain word has no uppercase after its first letter. It may have a bracket or quote on either side and one trailing
# punctuation mark.
_OPENING = r"[\p{Ps}\p{Pi}\"'¿¡]"
_CLOSING = r"[\p{Pe}\p{Pf}\"']"
_LETTERS = r"\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+"
_PLAIN_WORD = f"(?<![^{WHITESPACE_CHARS}]){_OPENING}?{_LETTERS}{_CLOSING}?[.,;:!?]?(?![^{WHITESPACE_CHARS}])"
_SENTENCE_END = rf"[\p{{L}}\p{{N}}][.!?。]{_CLOSING}?\s*$"


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL predicates on the signals. It abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length", "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words", "false"
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("capitals", "n_capitals > 0.2 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.75)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
    Rule(
        "plain_words", "n_plain_words <= 0.8 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    Rule("stop_words", "n_stop_words < least(2, n_words div 20)", "n_stop_words >= 4"),
    Rule(
        "sentences",
        "n_sentence_lines <= 0.5 * n_lines",
        "n_sentence_lines > 0.8 * n_lines",
    ),
)


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts available to rules, computed over the full text (0 for null and empty texts).

    Lines without words are ignored. `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by a repeated n-gram of `REPEAT_WINDOW` words. `n_stop_words` counts distinct stop words.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        "doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_sentence_lines": size(F.filter("lines", _ends_sentence)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_plain_words": regexp_count("text", lit(_PLAIN_WORD)),
        "n_distinct_words": size(array_distinct("words")),
        "n_stop_words": size(array_intersect("words", lit(STOP_WORDS))),
    }
    return tokenized.select(
        "doc_id", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Return each row's signals, `votes` and `quality` score from 0 to 1, along with the fitted label model.

    Every row is used for fitting and is scored, including duplicates and rows with a null id. With the default rules,
    a text without words gets only bad votes and abstentions. Empty input returns no rows and the prior model.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    with_votes = materialize(compute_signals(docs)).withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    pattern_counts = with_votes.groupBy("votes").count().collect()
    model = label_model.fit(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    return with_votes.withColumn("quality", model.posterior(col("votes"))), model


def _ends_sentence(line: Column) -> Column:
    return substring(rtrim(line), -4, 4).rlike(_SENTENCE_END)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Most texts have no repeats, which a cheap hash check detects. Otherwise, the n-grams are sorted and compared.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def all_ngrams_distinct(word_hashes: Column) -> Column:
        ngram_hashes = transform(
            starts,
            lambda start: xxhash64(F.slice(word_hashes, start + 1, REPEAT_WINDOW)),
        )
        return size(array_distinct(ngram_hashes)) == size(starts)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == get(sorted_ngrams, i - 1).text) | (
                ngram.text == get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(
                repeat_starts,
                lambda start, i: least(get(repeat_starts, i + 1) - start, width),
            )
        )

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            bind(transform(words, lambda word: xxhash64(word)), all_ngrams_distinct), 0
        )
        .otherwise(
            bind(
                bind(sort_array(transform(starts, build_ngram)), find_repeat_starts),
                count_covered_words,
            )
        )
    )
