"""Split a corpus into words once and store it in blocks of whole documents for n-gram passes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagoa.llm.arrays import as_lists, slice_by_bytes, flatten_lists
from lagoa.llm.corpus import document_id, document_text
from lagoa.llm.shards import write_bucketed

BLOCK_WORDS = 1_000_000
_BYTES_PER_WORD = 6
_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, lengths array<long>, "
    "vocabulary array<long>, words binary, tokens long"
)


@dataclass(frozen=True)
class WordBlocks:
    """A corpus with one row per block, and the number of `shards` that makes each one block-sized.

    Text is split on ASCII whitespace and A-Z is lowercased; null text has no words. Blocks are
    dictionary-encoded: `vocabulary` holds 64-bit word hashes and `words` holds indices into it.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        held_out: Column | None = None,
        block_words: int = BLOCK_WORDS,
    ) -> "WordBlocks":
        """Build blocks from `text`. `block_words` controls how much a task holds in memory."""

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_bytes(
                    batch["text"], block_words * _BYTES_PER_WORD
                ):
                    yield _build_block(batch[row_slice])

        held_out_flag = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
        texts = docs.select(
            document_id(), held_out_flag.alias("held_out"), document_text()
        )
        blocks = texts.mapInArrow(encode_blocks, _SCHEMA)
        blocks = blocks.withColumn("part", F.monotonically_increasing_id())
        blocks = write_bucketed([blocks], "words", by="part")
        total_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
        return cls(blocks, total_tokens // block_words + 1)


def word_fingerprints(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the hash of every word in a block, in document order."""
    return flatten_lists(block["vocabulary"])[word_indices(block)]


def word_indices(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vocabulary index of every word in a block, in document order."""
    byte_planes = np.frombuffer(block["words"][0].as_buffer(), np.uint8).reshape(4, -1)
    return byte_planes.T.ravel().view("<i4")


def _build_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    is_word = pc.not_equal(split_texts.flatten(), "")
    words = split_texts.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    doc_indices = pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    arrays = {
        "doc_ids": docs["doc_id"],
        "held_out": docs["held_out"],
        "lengths": np.bincount(doc_indices, minlength=len(docs)),
        "vocabulary": np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), "u8").view(
            np.int64
        ),
    }
    # Byte-shuffle the indices (all low bytes first, and so on), which compresses much better.
    byte_planes = words.indices.to_numpy().astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {name: as_lists(values, [0, len(values)]) for name, values in arrays.items()}
        | {"words": [byte_planes.tobytes()], "tokens": [len(words) + len(docs)]}
    )
