"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Evaluation requires no shuffle or Python UDFs and takes O(n log n) time for a text of n words. The
metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from searchtrail.llm.documents import (
    pack_row_struct,
    select_id_and_text,
    evaluate_once,
    sanitized_text,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für in ist mit nicht sich und von zu
    au dans de des du en est et il la le les pas pour que qui sur un une
    con de del el en es la las los no para por que se un una y
    """.split())

_ColumnTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class QualityRule:
    """A rule that requires ``count``, or ``count / per``, to be within inclusive bounds.

    ``count`` and ``per`` name output columns of ``evaluate_quality``. The rule passes when the
    ``per`` column is 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def broken(self) -> Column:
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        return coalesce(~value.between(self.at_least, self.at_most), lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_letters", "n_letters", "word_chars", at_least=0.6),
    QualityRule("capitals", "n_capitals", "n_letters", at_most=0.5),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, text counts, ``broken_rules`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line; ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once.

    Null or empty texts have zero counts, and long texts are not truncated. Rows are evaluated
    independently, including those with null or duplicate ids. Other columns are ignored. Empty
    input produces empty output.
    """
    return _apply_rules(select_id_and_text(docs), rules, stop_words)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns and duplicates."""
    evaluated_df = _apply_rules(
        pack_row_struct(docs, sanitized_text().alias("text")), rules, stop_words
    )
    return evaluated_df.filter("kept").select("row.*")


def _apply_rules(
    df: DataFrame, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> DataFrame:
    text = col("text")
    text_parts = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    counts = evaluate_once(
        text_parts,
        lambda parts: _compute_text_counts(
            text, parts["words"], parts["lines"], stop_words
        ),
    )
    # ``inline`` blocks predicate pushdown, which would recompute the counts for every rule.
    counts_df = df.select("*", inline(array(counts))).drop("text")
    failed_rules = array(*[when(rule.broken(), rule.name) for rule in rules]).cast(
        "array<string>"
    )
    evaluated_df = counts_df.withColumn("broken_rules", array_compact(failed_rules))
    return evaluated_df.withColumn("kept", size("broken_rules") == 0)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidates are found by 32-bit hash, then compared by their words to rule out collisions.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    candidate_positions = _find_duplicate_positions(
        sequence(lit(0), size(words) - 3),
        tag=lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32) + pos,
        content=lambda key: shiftright(key, 32),
        position=lambda key: key.bitwiseAND(2**32 - 1),
    )
    duplicate_positions = _find_duplicate_positions(
        candidate_positions,
        tag=lambda pos: concat_ws(" ", *get_trigram(pos), pos.cast("string")),
        content=lambda key: substring_index(key, " ", 3),
        position=lambda key: substring_index(key, " ", -1),
    )
    word_positions = flatten(
        transform(duplicate_positions, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(word_positions))


def _find_duplicate_positions(
    positions: Column,
    tag: _ColumnTransform,
    content: _ColumnTransform,
    position: _ColumnTransform,
) -> Column:
    """Find positions with duplicate content by sorting and comparing adjacent entries.

    ``tag`` builds a sort key from the content followed by its position. ``content`` and
    ``position`` extract those parts from the key.
    """

    def find_adjacent_duplicates(sorted_keys: Column) -> Column:
        match_indices = F.filter(
            sequence(lit(0), size(sorted_keys)),
            lambda i: content(get(sorted_keys, i)) == content(get(sorted_keys, i + 1)),
        )
        duplicate_keys = flatten(
            transform(
                match_indices, lambda i: array(sorted_keys[i], sorted_keys[i + 1])
            )
        )
        return array_distinct(
            transform(duplicate_keys, lambda key: position(key).cast("int"))
        )

    return evaluate_once(
        sort_array(transform(positions, tag)), find_adjacent_duplicates
    )
