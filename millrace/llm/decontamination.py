"""Find and remove corpus passages that overlap with benchmark items.

The items are compiled into a broadcast suffix automaton and documents are matched map-side, so
the corpus is not shuffled. A benchmark too large for one automaton is split into size-limited
blocks, which gives the same result at the cost of one scan per block.
"""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from millrace.llm.automaton import ItemAutomaton
from millrace.llm.frames import text_key, unpack, with_fields
from millrace.operators.skew import lookup_join
from millrace.sources.workspace import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII bytes. Only A-Z is lower-cased.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD.match(bytes([byte])) else 32 for byte in range(256)
).lower()

OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_cut": pa.int64(),
        "cut_text": pa.string(),
    }
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, compiled into one broadcast automaton per block."""

    blocks: Sequence[Broadcast]


def normalize_words(text: bytes | None) -> list[bytes]:
    """Split UTF-8 text into normalised words."""
    return (text or b"").translate(NORMALIZATION_TABLE).split()


def compile_benchmark(
    items_df: DataFrame,
    window_size: int = 10,
    item_coverage: float = 1.0,
    key_col: str = "item_id",
    text_col: str = "text",
    block_bytes: int = 4 * 2**20,
) -> Benchmark:
    """Compile benchmark items into broadcast automata for matching.

    A match must be ``window_size`` words long or cover ``item_coverage`` of its item, so by default
    an item shorter than the window must match in full. Items without words match nothing. Duplicate
    rows and keys are allowed. An item with a null key is matched but omitted from ``item_ids``.

    Items are collected to the driver one block at a time, after checking that each block holds at
    most ``block_bytes`` plus one item. A block's automaton uses about 60 times that much memory.
    """
    if window_size < 1 or not 0 < item_coverage <= 1:
        raise ValueError("window must be positive, and item_coverage in (0, 1]")
    items_df = items_df.where(col(text_col).isNotNull()).select(
        col(key_col).cast("string").alias("id"),
        col(text_col).cast("binary").alias("text"),
    )
    items_df = materialize(items_df.distinct(), "items")
    item_bytes = length("text") + coalesce(octet_length("id"), lit(0))

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id", "text"), lit(num_blocks))

    def get_max_block_size(num_blocks: int) -> int:
        sizes_df = items_df.groupBy(assign_block(num_blocks)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        return sizes_df.agg(F.max("bytes")).first()[0] or 0

    def build_automaton(block_df: DataFrame) -> ItemAutomaton:
        return ItemAutomaton.of(
            (item_id, words, min(window_size, math.ceil(item_coverage * len(words))))
            for item_id, text in block_df.collect()
            if (words := normalize_words(bytes(text)))
        )

    num_blocks = 1
    while (max_size := get_max_block_size(num_blocks)) > block_bytes:
        num_blocks = math.ceil(1.1 * num_blocks * max_size / block_bytes)
    block_dfs = (
        items_df.where(assign_block(num_blocks) == block_id)
        for block_id in range(num_blocks)
    )
    broadcast = items_df.sparkSession.sparkContext.broadcast
    return Benchmark(
        [broadcast(tuple(build_automaton(block_df))) for block_df in block_dfs]
    )


def find_overlap(
    docs_df: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark.

    ``n_words`` is the document's word count and ``n_hit`` the matched word count. ``hit_spans``
    holds the matched word ranges (zero-based, end exclusive), and ``item_ids`` the matched item ids
    as sorted strings. ``cut_text`` is the text after removing those spans and any new matches their
    removal creates, or null if nothing matches. ``n_cut`` is the total number of words removed.

    Null or empty text has no words. Each row is matched independently and in full, so duplicate
    rows get the same result. Either input may be empty. Input columns with the same name as an
    output column are overwritten.
    """
    *prior_blocks, last_block = benchmark.blocks
    packed_df = docs_df.select(struct("*").alias("row"), col(text_col).alias("text"))
    prior_matches = lit(None).cast("array<struct<item_ids: array<string>>>")
    if prior_blocks:
        packed_df = packed_df.withColumn("text_key", text_key("text"))
        match_dfs = (
            with_fields(packed_df, _match_block(block, prior_matches))
            .where("n_hit > 0")
            .select("text_key", struct("item_ids", "hit_spans").alias("known"))
            for block in prior_blocks
        )
        matches_df = reduce(
            DataFrame.unionByName, [materialize(df, "hits") for df in match_dfs]
        )
        matches_df = matches_df.groupBy("text_key").agg(
            collect_set("known").alias("known")
        )
        packed_df, prior_matches = lookup_join(
            packed_df, materialize(matches_df, "hits"), ["text_key"]
        ), col("known")
    scanned_df = with_fields(packed_df, _match_block(last_block, prior_matches))
    return unpack(scanned_df, **{field.name: col(field.name) for field in OVERLAP_TYPE})


def remove_overlap(
    docs_df: DataFrame,
    benchmark: Benchmark,
    max_coverage: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each matched span with a line break, preserving all document columns.

    New matches created by a removal are removed too. A document that would lose more than
    ``max_coverage`` of its words is dropped. Documents without a match, including null and empty
    ones, are unchanged.

    A single block needs one scan and no materialization. With multiple blocks, a removal can create
    a match in another block, so modified documents are rescanned until none changes.
    """

    def remove_matches(df: DataFrame) -> DataFrame:
        scanned_df = find_overlap(
            df.withColumn("text", col("row")[text_col]), benchmark
        )
        row = col("row").withField(
            f"`{text_col}`", coalesce("cut_text", col("row")[text_col])
        )
        removal_budget = coalesce("spare_words", max_coverage * col("n_words")) - col(
            "n_cut"
        )
        updated_df = scanned_df.select(
            row.alias("row"), removal_budget.alias("spare_words"), "n_cut"
        )
        return updated_df.where("spare_words >= 0")

    pending_df = docs_df.select(
        struct("*").alias("row"), lit(None).alias("spare_words")
    )
    if len(benchmark.blocks) == 1:
        return unpack(remove_matches(pending_df))
    clean_dfs = []
    while True:
        scanned_df = materialize(remove_matches(pending_df), "cut")
        clean_dfs.append(scanned_df.where("n_cut = 0"))
        pending_df = scanned_df.where("n_cut > 0")
        if pending_df.isEmpty():
            return unpack(reduce(DataFrame.unionByName, clean_dfs))


def _match_block(block: Broadcast, prior_matches: Column) -> Column:
    """Match the ``text`` column against one block, merging in other blocks' ``prior_matches``."""

    def match_document(text: bytes | None, other_matches: list[dict] | None) -> tuple:
        automaton = ItemAutomaton(*block.value)
        words = normalize_words(text)
        spans, id_sets = [], {}
        for start, end, ids in automaton.find(words):
            spans.append((start, end))
            id_sets[id(ids)] = ids
        item_ids = set().union(*id_sets.values())
        for other_match in other_matches or ():
            spans += [(span["start"], span["end"]) for span in other_match["hit_spans"]]
            item_ids.update(other_match["item_ids"])
        if not (spans := _merge_spans(spans)):
            return len(words), 0, [], [], 0, None
        hit_count = sum(end - start for start, end in spans)
        retained_indices = automaton.remainder(words, spans)
        sorted_ids = sorted(item_ids - {None})
        return (
            len(words),
            hit_count,
            sorted_ids,
            spans,
            len(words) - len(retained_indices),
            _remove_matched_text(text, retained_indices),
        )

    @arrow_udf(from_arrow_type(OVERLAP_TYPE))
    def compute_overlap(texts: pa.Array, other_matches: pa.Array) -> pa.Array:
        results = [
            match_document(text.as_py(), matches.as_py())
            for text, matches in zip(texts, other_matches)
        ]
        return pa.array(results, OVERLAP_TYPE)

    return compute_overlap(col("text").cast("binary"), prior_matches)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_matched_text(text: bytes, retained_indices: Sequence[int]) -> str:
    """Replace each span of non-retained words, and its surrounding whitespace, with a newline."""
    word_offsets = [word.span() for word in WORD.finditer(text)]
    index_pairs = pairwise([-1, *retained_indices, len(word_offsets)])
    spans = [(left + 1, right) for left, right in index_pairs if left + 1 < right]
    starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    segments = (text[start:end].strip() for start, end in zip(starts, ends))
    return b"\n".join(segment for segment in segments if WORD.search(segment)).decode(
        errors="replace"
    )
