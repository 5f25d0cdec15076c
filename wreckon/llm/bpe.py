"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, which trainers
can memory-map directly. All transformations are row-wise and need no shuffle: duplicate rows are
preserved, other columns are unaffected, and empty input produces empty output.
"""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.bpe_codec import (
    ID_TYPE,
    BpeDecoder,
    BpeEncoder,
    BpeVocabulary,
    parse_vocabulary,
)
from wreckon.llm.columns import named, sanitize_text
from wreckon.llm.kernels import Kernel, apply_kernel
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.llm.tokenizer_files import default_tokenizer_path


def bpe_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = repartition_if_small(read_table(spark, input_dir, "documents"))
    encoded = docs.select("doc_id", round_trip(load_vocabulary()).alias("coded"))
    return encoded.select(
        "doc_id",
        count_packed_ids("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def load_vocabulary(path: str | Path | None = None) -> BpeVocabulary:
    """Load a tokenizer JSON file. The vocabulary is sent to executors in the task closure."""
    return parse_vocabulary(
        Path(path or default_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )


def tokenize(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if decoding the token ids reproduces the sanitized text.
    """
    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    return texts.withColumn("coded", round_trip(vocabulary)).select(
        F.col("id").alias(id_column),
        F.col("coded.ids").alias("token_ids"),
        count_packed_ids("coded.ids").alias("n_tokens"),
        (F.col("coded.decoded") == F.col("text")).alias("round_trips"),
    )


def count_packed_ids(packed_ids: Column | str) -> Column:
    return (F.octet_length(packed_ids) / ID_TYPE.itemsize).cast("long")


def encode(vocabulary: BpeVocabulary, text_column: str = "text") -> Column:
    """Encode the full text as packed token ids. Null or empty text produces no ids.

    No special tokens are added, but any that appear literally in the text map to their ids.
    """
    return apply_kernel(
        lambda: BpeEncoder(vocabulary), sanitize_text(text_column), "binary"
    )


def decode(vocabulary: BpeVocabulary, ids_column: str = "ids") -> Column:
    """Decode packed token ids to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = F.coalesce(named(ids_column), F.lit(b""))
    return apply_kernel(lambda: BpeDecoder(vocabulary), ids, "string")


def round_trip(vocabulary: BpeVocabulary, text_column: str = "text") -> Column:
    """Encode and decode in one Python worker call, returning a struct of ``ids, decoded``."""

    def make_kernel() -> Kernel:
        encoder = BpeEncoder(vocabulary)
        decoder = BpeDecoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return encode_and_decode

    return apply_kernel(
        make_kernel, sanitize_text(text_column), "struct<ids binary, decoded string>"
    )
