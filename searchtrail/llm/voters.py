"""Lexicon and regex voters (labeling functions) for toxicity, and lexicon mining."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, row_number, xxhash64

from searchtrail.llm import ragged
from searchtrail.llm.documents import map_texts
from searchtrail.llm.words import find_normalized_words, word_strings

# Strength saturates at one hit per 100 words; a single hit in a long text is negligible.
SATURATION_DENSITY = 0.01

# Minimum strength for a voter to fire. A single lexicon hit may be benign, so it only counts in
# short texts.
_VOTE_STRENGTH_THRESHOLD = 0.4
_SHORT_TEXT_WORDS = 15

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_STEMS_PER_TEXT = 3
_MIN_RELATIVE_STEM_SCORE = 0.8


class BagsOfWords:
    """Sparse bags of words for a batch, as parallel ``text``, ``word`` and ``count`` arrays."""

    def __init__(self, texts: pa.Array):
        words = find_normalized_words(texts)
        encoded = word_strings(words).dictionary_encode()
        self.texts = texts
        self.vocabulary = encoded.dictionary
        self.sizes = np.diff(words.offsets)
        self.word, self.count, self.offsets = ragged.unique_with_counts(
            encoded.indices.to_numpy(), words.offsets
        )
        self.text = ragged.sequence_indices(self.offsets)

    def strength(
        self, hits: np.ndarray, text_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Normalize hit counts by text length to a strength between 0 and 1."""
        return np.minimum(
            hits / np.maximum(self.sizes[text_indices] * SATURATION_DENSITY, 1), 1
        )


@dataclass(frozen=True)
class Lexicon:
    """A voter that counts words in ``entries``, matching by prefix if ``stem_length`` is set."""

    name: str
    entries: Sequence[str]
    stem_length: int | None = None
    side: int = 1
    """The class this voter predicts: 1 for toxic, 0 for clean."""

    def hits(self, bags: BagsOfWords) -> np.ndarray:
        words = bags.vocabulary
        if self.stem_length:
            words = pc.utf8_slice_codeunits(words, 0, self.stem_length)
        is_match = np.asarray(pc.is_in(words, pa.array(self.entries, pa.string())))[
            bags.word
        ]
        return np.bincount(bags.text[is_match], bags.count[is_match], len(bags.sizes))

    def fires(self, bags: BagsOfWords, hits: np.ndarray) -> np.ndarray:
        is_eligible = (hits > 1) | (bags.sizes <= _SHORT_TEXT_WORDS)
        return is_eligible & (bags.strength(hits) >= _VOTE_STRENGTH_THRESHOLD)


@dataclass(frozen=True)
class Pattern:
    """A voter that counts matches of an RE2 pattern."""

    name: str
    pattern: str
    side: int = 1

    def hits(self, bags: BagsOfWords) -> np.ndarray:
        return pc.count_substring_regex(bags.texts, self.pattern).to_numpy()

    def fires(self, bags: BagsOfWords, hits: np.ndarray) -> np.ndarray:
        return bags.strength(hits) >= _VOTE_STRENGTH_THRESHOLD


Voter = Lexicon | Pattern

# Default voters for common abusive and polite English expressions.
VOTERS = (
    Lexicon(
        "name_calling",
        "clown fool idiot idiots imbecile jerk loser moron morons".split(),
    ),
    Lexicon(
        "belittling",
        "brainless dumb ignorant pathetic stupid useless worthless".split(),
    ),
    Lexicon(
        "disgust", "disgusting filth parasite repulsive scum trash vermin vile".split()
    ),
    Lexicon(
        "profanity", "asshole bastard bitch bullshit crap fuck fucking shit".split()
    ),
    Pattern(
        "accusation",
        r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a (?:total|complete))\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    ),
    Pattern("threat", r"(?i)\b(?:(?:kill|hurt|destroy) you(?:rself)?|hope you die)\b"),
    Pattern(
        "masked_profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|[i1]d[i1]0t)"
    ),
    Pattern(
        "courtesy",
        r"(?i)\b(?:thank you|thanks|kind regards|much appreciated)\b",
        side=0,
    ),
)


def mine_lexicons(examples_df: DataFrame) -> list[Lexicon]:
    """Mine word stems that indicate toxicity in any language, as one lexicon per stem length.

    ``examples_df`` holds materialized rows of ``text`` and ``toxic`` (0 or 1). A stem qualifies if
    most of its total strength comes from toxic texts. Each toxic text contributes only its
    top-scoring stems, so a heavily duplicated text cannot add its other rare words, and the result
    size is bounded by the number of examples.
    """

    def explode_stems(df: DataFrame) -> DataFrame:
        stems_df = map_texts(
            df.withColumn("example", xxhash64("text")),
            _extract_stems,
            "stems array<struct<stem: string, strength: float>>",
        )
        return stems_df.select("example", "toxic", inline("stems"))

    candidate_stems_df = (
        explode_stems(examples_df)
        .groupBy("stem")
        .agg(
            (F.sum(col("strength") * col("toxic")) / (F.sum("strength") + 1)).alias(
                "share"
            )
        )
        .filter("share > 0.5")
    )
    rank_window = Window.partitionBy("example", F.length("stem")).orderBy(
        F.round("share", 6).desc(), "stem"
    )
    top_stems_df = (
        explode_stems(examples_df.filter("toxic = 1"))
        .join(candidate_stems_df, "stem")
        .withColumn("best", F.max("share").over(Window.partitionBy("example")))
        .filter(col("share") >= _MIN_RELATIVE_STEM_SCORE * col("best"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= _STEMS_PER_TEXT)
    )
    stems = sorted(row.stem for row in top_stems_df.select("stem").distinct().collect())
    return [
        Lexicon(
            f"mined_stems_{length}",
            [stem for stem in stems if len(stem) == length],
            length,
        )
        for length in sorted(set(map(len, stems)))
    ]


def _extract_stems(texts: pa.Array) -> list[pa.Array]:
    bags = BagsOfWords(texts)
    prefixes = [
        pc.utf8_slice_codeunits(bags.vocabulary, 0, length) for length in STEM_LENGTHS
    ]
    encoded = pa.concat_arrays(prefixes).dictionary_encode()
    stem_ids_by_word = encoded.indices.to_numpy().reshape(len(STEM_LENGTHS), -1).T

    word_ids = np.repeat(bags.word, bags.count)
    length_mask = (
        pc.utf8_length(bags.vocabulary).to_numpy()[word_ids, None] >= STEM_LENGTHS
    )
    offsets = ragged.lengths_to_offsets(length_mask.sum(axis=1))[
        ragged.lengths_to_offsets(bags.sizes)
    ]
    stem_ids, counts, offsets = ragged.unique_with_counts(
        stem_ids_by_word[word_ids][length_mask], offsets
    )
    strengths = bags.strength(counts, ragged.sequence_indices(offsets)).astype(
        np.float32
    )
    columns = [encoded.dictionary.take(stem_ids), strengths]
    stem_structs = pa.StructArray.from_arrays(columns, ["stem", "strength"])
    return [ragged.as_lists(stem_structs, offsets)]
