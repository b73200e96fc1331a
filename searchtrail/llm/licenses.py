"""License notice detection using an exact set-similarity join of text blocks with templates.

Tokens are word bigrams, so matching ignores line wrapping and comment markers but respects word
order. Blocks overlap by half and are twice as long as the longest template, so every notice fits
entirely in one. A block matches a template if it contains enough of the template's tokens.

The join follows PPJoin (Xiao et al., 2008). With tokens sorted by ascending corpus frequency, a
match must share one of the template's first few tokens (prefix filter), have enough tokens (length
filter), and have enough left after the first shared one (positional filter). The filters produce
no false negatives, and the candidates are verified on their full token sets.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from searchtrail.llm import ragged
from searchtrail.llm.documents import select_id_and_text, map_texts
from searchtrail.llm.words import ALPHANUMERIC, find_words, word_strings
from searchtrail.operators.rows import create_local_df
from searchtrail.storage.scratch import materialize

LabelledTexts = Sequence[tuple[str, str]]

# License names, which require an exact phrase match.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# The standard wording of widely used licenses and notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "copyleft",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# The templates are broadcast, so their total size must be bounded.
MAX_TEMPLATE_WORDS = 100_000


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, and the license ``mentions`` and ``matches`` for each row.

    A mention is the ``start`` and ``label`` of a phrase. A match is the ``start`` of a block, a
    template's ``label`` and its ``containment`` in that block, which is at least ``threshold``.
    Starts are zero-based word offsets. Words are delimited by non-alphanumeric ASCII characters,
    and matching is ASCII case-insensitive. Tied templates are all returned.

    Null and empty texts have no mentions or matches, and long texts are not truncated. Every input
    row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    reader = _Reader(templates, phrases)
    scanned = map_texts(
        select_id_and_text(docs),
        reader.read,
        "n_words long, mentions array<struct<start: long, label: string>>, "
        "blocks array<struct<start: long, tokens: array<int>>>",
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    matches = _containment_join(
        scanned.select("row", inline("blocks")), reader, threshold
    )
    return (
        scanned.drop("blocks")
        .join(matches, "row", "left")
        .withColumn("matches", coalesce("matches", array()))
        .drop("row")
    )


def _containment_join(
    blocks: DataFrame, reader: "_Reader", threshold: float
) -> DataFrame:
    # Only template tokens contribute to an overlap, so the ranking has one entry for each of them.
    token_counts = dict(
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    )
    rarest_first = sorted(
        range(len(reader.tokens)), key=lambda token: token_counts.get(token, 0)
    )
    ranks = np.argsort(rarest_first).tolist()

    def build_index_entry(label: str, tokens: set[int]) -> tuple:
        min_overlap = next(
            n for n in range(1, len(tokens) + 1) if n / len(tokens) >= threshold
        )
        return label, sorted(ranks[token] for token in tokens), min_overlap

    entries = [build_index_entry(*template) for template in reader.templates]
    index = create_local_df(
        blocks.sparkSession, entries, "label string, wanted array<int>, needed int"
    )
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    prefixes = index.withColumn("token", explode(prefix))

    def get_rank(token: Column) -> Column:
        return from_json(lit(str(ranks)), "array<int>")[token]

    ranked_blocks = blocks.withColumn(
        "tokens", sort_array(transform("tokens", get_rank))
    )
    num_tokens = size("tokens")
    min_overlap = col("needed")
    overlap = array_intersect("wanted", "tokens")
    match = struct(
        "start", "label", (size(overlap) / size("wanted")).alias("containment")
    )
    return (
        ranked_blocks.select("*", posexplode("tokens").alias("position", "token"))
        .join(broadcast(prefixes), "token")
        .filter(num_tokens >= min_overlap)
        .filter(num_tokens - col("position") >= min_overlap)
        # Keep each pair only at its first shared token to avoid a deduplication shuffle.
        .filter((size(overlap) >= min_overlap) & (array_min(overlap) == col("token")))
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )


class _Reader:
    """Extracts phrase mentions and per-block template tokens from texts."""

    def __init__(self, templates: LabelledTexts, phrases: LabelledTexts):
        vocabulary: dict[bytes, int] = {}

        def encode_words(text: str) -> list[int]:
            words = re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode().lower())
            return [vocabulary.setdefault(word, len(vocabulary)) for word in words]

        self._phrases = [(label, encode_words(text)) for label, text in phrases]
        encoded_templates = [(label, encode_words(text)) for label, text in templates]
        lengths = [len(word_ids) for _, word_ids in encoded_templates]
        if min(lengths, default=0) < 2 or sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need 2 words each and {MAX_TEMPLATE_WORDS} at most."
            )
        self._stride = max(lengths)
        self._vocabulary = pa.array(vocabulary, pa.string())

        self.tokens: dict[tuple[int, int], int] = {}
        self.templates = [
            (
                label,
                {
                    self.tokens.setdefault(bigram, len(self.tokens))
                    for bigram in pairwise(word_ids)
                },
            )
            for label, word_ids in encoded_templates
        ]
        self._pair_codes = pa.array(
            first << 32 | second for first, second in self.tokens
        )

    def read(self, texts: pa.Array) -> list:
        words = find_words(pc.ascii_lower(texts), ALPHANUMERIC)
        vocab_indices = pc.index_in(word_strings(words), self._vocabulary).fill_null(-1)
        word_ids = vocab_indices.to_numpy().astype(np.int64)
        offsets = words.offsets
        return [
            np.diff(offsets),
            self._mentions(word_ids, offsets),
            self._blocks(word_ids, offsets),
        ]

    def _mentions(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list]:
        mentions = [[] for _ in offsets[1:]]
        for label, phrase in self._phrases:
            for start in np.flatnonzero(word_ids == phrase[0]):
                text_idx = offsets.searchsorted(start, "right") - 1
                end = start + len(phrase)
                if (
                    end <= offsets[text_idx + 1]
                    and word_ids[start:end].tolist() == phrase
                ):
                    mentions[text_idx].append((start - offsets[text_idx], label))
        return list(map(sorted, mentions))

    def _blocks(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        tokens = pc.index_in(word_ids[:-1] << 32 | word_ids[1:], self._pair_codes)
        positions = np.flatnonzero(tokens.is_valid())
        tokens = tokens.drop_null().to_numpy()
        text_idx = offsets.searchsorted(positions, "right") - 1
        block_idx = (positions - offsets[text_idx]) // self._stride

        # Assign each token to the block that starts in its stride and to the previous block.
        entries = np.hstack(
            [[text_idx, block_idx, tokens], [text_idx, block_idx - 1, tokens]]
        )
        entries = entries[
            :, np.tile(positions + 1 < offsets[text_idx + 1], 2) & (entries[1] >= 0)
        ]
        entries = entries[:, np.lexsort(entries[::-1])]
        text_idx, block_idx, tokens = entries[:, ragged.run_offsets(*entries)[:-1]]
        block_offsets = ragged.run_offsets(text_idx, block_idx)
        blocks = pa.StructArray.from_arrays(
            [
                block_idx[block_offsets[:-1]] * self._stride,
                ragged.as_lists(tokens.astype(np.int32), block_offsets),
            ],
            ["start", "tokens"],
        )
        return ragged.as_lists(
            blocks, text_idx[block_offsets[:-1]].searchsorted(np.arange(len(offsets)))
        )
