"""Count unigram tokens, reusing computation across words with a common prefix.

Each task splits its texts into pre-tokens, inserts each batch's distinct pre-tokens into a trie,
and sums their terminal counts per text. There is no shuffle, so frequent words cannot cause skew.
"""

import itertools
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, try_divide
from sentencepiece import SentencePieceProcessor

from millrace.llm.frames import with_fields
from millrace.llm.unigram import PreTokenTrie, UnigramVocabulary
from millrace.sources import paths

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 2**20

# SentencePiece encodes a space as U+2581. No piece spans a word and the following space.
PRE_TOKEN = re.compile("▁*[^▁]+|▁+")
CROSS_WORD_PIECE = re.compile("[^▁]▁")


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    files_df = spark.read.format("binaryFile").load(paths.require_exists(spark, path))
    model_row = (
        files_df.filter(col("length") <= MAX_MODEL_BYTES).select("content").first()
    )
    if model_row is None:
        raise ValueError(f"{path} is empty or larger than {MAX_MODEL_BYTES} bytes")
    return bytes(model_row[0])


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece, excluding special and byte pieces.

    Unigram models store these directly. BPE models store integer merge ranks, which are converted
    to probabilities using Zipf's law, so the resulting token counts only approximate BPE counts.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }
    if any(CROSS_WORD_PIECE.search(piece) for piece in scores):
        raise ValueError("The model has pieces that span several words")
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = math.fsum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def count_tokens(
    docs_df: DataFrame, model: bytes, text: str = "text", trie_words: int = 400_000
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` for each full text, using a model from ``read_model``.

    Text is normalised by the model's rules, and BOS and EOS tokens are not counted. An
    out-of-vocabulary character counts as one token per UTF-8 byte if the model has byte pieces, and
    as one token otherwise. A trie is built each time ``trie_words`` distinct pre-tokens accumulate,
    which bounds memory without affecting the counts.

    Null or empty text has zero tokens. Counts depend only on the text, so duplicate rows get equal
    counts and empty input gives empty output. Existing columns with the output names are replaced.
    """
    processor = SentencePieceProcessor(model_proto=model)
    byte_fallback = any(
        processor.is_byte(piece_id) for piece_id in range(len(processor))
    )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model, piece_scores(processor))
    )

    @arrow_udf("n_pre_tokens long, n_tokens long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalize = SentencePieceProcessor(
            model_proto=broadcast_model.value[0]
        ).normalize
        vocab = UnigramVocabulary(broadcast_model.value[1], byte_fallback)
        for batch in batches:
            texts = (
                normalize((value.as_py() or b"").decode(errors="replace"))
                for value in batch
            )
            counts = list(
                _iter_token_counts(map(PRE_TOKEN.findall, texts), vocab, trie_words)
            )
            yield pa.array(
                counts, pa.struct({"n_pre_tokens": pa.int64(), "n_tokens": pa.int64()})
            )

    return with_fields(docs_df, count_tokens_udf(col(text).cast("binary")))


def token_totals(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the document count, token count and fertility (tokens per pre-token) by group."""
    return counts_df.groupBy(*group_cols).agg(
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        try_divide(F.sum("n_tokens"), F.sum("n_pre_tokens")).alias("fertility"),
    )


def _iter_token_counts(
    texts: Iterator[list[str]], vocabulary: UnigramVocabulary, trie_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the pre-token count and token count of each text."""
    for first_text in texts:
        word_to_id, encoded_texts = defaultdict(itertools.count().__next__), []
        for words in itertools.chain([first_text], texts):
            encoded_texts.append(
                np.fromiter(map(word_to_id.__getitem__, words), np.int32, len(words))
            )
            if len(word_to_id) >= trie_words:
                break
        token_counts = PreTokenTrie(list(word_to_id), vocabulary).terminal_counts
        yield from ((len(ids), int(token_counts[ids].sum())) for ids in encoded_texts)
