"""Document token counts under a unigram vocabulary, for budgeting and mixing training data."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from wreckon.llm.columns import sanitize_text
from wreckon.llm.kernels import apply_kernel
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.llm.tokenizer_files import default_tokenizer_path
from wreckon.llm.unigram import TokenCounter, UnigramVocabulary, parse_vocabulary


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count as ``n_tokens``."""
    docs = repartition_if_small(read_table(spark, folder, "documents"))
    return docs.select("doc_id", count_tokens(load_vocabulary()).alias("n_tokens"))


def load_vocabulary(path: str | Path | None = None) -> UnigramVocabulary:
    """Read the pieces and scores of a SentencePiece model.

    BPE models, including the default, are also loaded as unigram vocabularies. Token counts then
    come from the highest-scoring segmentation and may differ from those produced by BPE merges.
    """
    return parse_vocabulary(
        Path(path or default_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    )


def count_tokens(vocabulary: UnigramVocabulary, text_column: str = "text") -> Column:
    """Count tokens in the highest-scoring segmentation of each full text; 0 if null or empty.

    Follows the tokenizers library's Unigram model. Scores are summed in double precision, and ties
    go to the path with the longer last piece. An out-of-vocabulary character counts as its UTF-8
    bytes if byte fallback is enabled; otherwise consecutive unknown characters count as one token.
    BOS and EOS tokens are excluded. Each row is counted independently.
    """
    return apply_kernel(
        lambda: TokenCounter(vocabulary), sanitize_text(text_column), "long"
    )
