"""Token counts for a unigram tokenizer, using dynamic programming over a trie of pre-tokens.

Each task builds a trie from the distinct pre-tokens in a slice of texts, scores every shared prefix
once, and stores the token count at each terminal node. Tokens are never materialized, and there is
no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatt.llm.batches import map_rows, with_struct_fields
from stockwatt.llm.documents import sanitize_text
from stockwatt.llm.kernels.arrays import (
    mark_run_starts,
    count_marked,
    parent_indices,
    as_byte_array,
)
from stockwatt.llm.kernels.lattice import viterbi_token_counts
from stockwatt.llm.kernels.words import Words, encode_words
from stockwatt.llm.vocabulary import SPACE_MARK, Vocabulary

TRIE_SLICE_BYTES = 4 * 1024**2


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the text's most likely segmentation.

    As in SentencePiece, a space is prepended, and a pre-token is a run of spaces plus the text up
    to the next space. Ties go to the shortest segmentation. Null or empty text has no tokens, and
    long text is not truncated. Rows are counted independently, regardless of id. Existing columns
    with these names are replaced, and empty input returns no rows.
    """
    text = F.replace(sanitize_text(), F.lit(SPACE_MARK), F.lit(" "))
    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), text)).otherwise(
        ""
    )
    kernel = partial(_count_tokens, vocabulary)
    schema = "n_pre_tokens bigint, n_tokens bigint"
    return with_struct_fields(
        docs, map_rows(kernel, schema, prefixed_text, slice_bytes=TRIE_SLICE_BYTES)
    )


def _count_tokens(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    pre_tokens = _pre_tokenize(texts)
    return pre_tokens.counts, pre_tokens.totals(
        viterbi_token_counts(pre_tokens.distinct, vocabulary)
    )


def _pre_tokenize(texts: pa.Array) -> Words:
    data, text_offsets = as_byte_array(texts)
    is_space = data == ord(" ")
    is_start = is_space & mark_run_starts(is_space)
    is_start[text_offsets[text_offsets < len(data)]] = True
    offsets = np.append(np.flatnonzero(is_start), len(data))
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return encode_words(
        pre_tokens, parent_indices(count_marked(is_start, text_offsets)), len(texts)
    )
