"""Predefined corpus jobs. Each takes a Spark session and a data directory, and reports on every ``documents`` row.

Reports contain hashes instead of text, so two runs can be compared without storing two copies of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.llm.components import COMPONENT
from centrate.llm.corpus import ID, TEXT, text_or_empty
from centrate.llm.decontamination import find_contamination
from centrate.llm.expressions import extract_words
from centrate.llm.language_id import identify_languages, fit_language_profiles
from centrate.llm.line_dedup import remove_repeated_lines
from centrate.llm.minhash import MinHash
from centrate.llm.near_dedup import find_near_duplicates
from centrate.llm.packing import tokenize_and_chunk, pack_chunks
from centrate.llm.quality import SIGNALS, apply_quality_rules
from centrate.llm.substring_dedup import remove_repeated_windows
from centrate.llm.suffix_dedup import remove_repeated_bytes
from centrate.llm.tokenization import Vocabulary
from centrate.llm.toxicity import score_toxicity, train_toxicity_model
from centrate.operators.small_data import join_lookup
from centrate.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, source-level boilerplate counts, and whether it passes the filters."""
    quality_df = apply_quality_rules(read_documents(spark, data_dir))
    return quality_df.select(
        ID, *SIGNALS, "base_failed", "kept", "n_removed_lines", "n_removed_words"
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 100-byte substrings, keeping the first occurrence."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        ID,
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by deduplicating 13-word windows against earlier documents."""
    normalized_text = F.concat_ws(" ", extract_words(text_or_empty()))
    deduped_df = remove_repeated_windows(read_documents(spark, data_dir))
    return deduped_df.select(
        ID, "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap 13-word windows of ``benchmark`` items, and which items match."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        ID,
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines removed per document by deduplicating three-line windows, keeping the first occurrence."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        ID,
        "n_lines",
        "n_removed_lines",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256(text_or_empty()).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using an 85% Jaccard threshold on three-word shingles."""
    clustered_df = find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=3, min_percent=85)
    )
    return clustered_df.select(ID, "n_shingles", COMPONENT, "kept")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out 25% of documents from training to measure accuracy."""
    docs_df = read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(4) == 2
    )
    profiles = fit_language_profiles(docs_df.where("NOT held_out"))
    return identify_languages(docs_df, profiles).select(
        ID, "held_out", "lang_pred", "score"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, holding out 20% of documents from training to measure accuracy.

    Documents marked toxic in ``labels`` are the positive examples. Other labels are used only to estimate the prior.
    """
    is_held_out = _assign_fold(5) == 0
    docs_df = read_documents(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    n_toxic, n_labelled = labels_df.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    positives_df = join_lookup(
        docs_df.select(ID, TEXT),
        labels_df.where("toxic = 1").select(ID).distinct(),
        [ID],
    )
    # Smooth the prior towards 10% when there are few labels.
    model = train_toxicity_model(
        positives_df,
        docs_df.where(~is_held_out),
        prior=(n_toxic + 1) / (n_labelled + 10),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        ID, is_held_out.alias("held_out"), "score", predicted
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the placement of each document chunk when packed into as few 2,048-token sequences as possible."""
    return packing_index(
        read_documents(spark, data_dir), Vocabulary.load(TOKENIZER_FILE, tokenizer_dir)
    )


def packing_index(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token IDs with a checksum."""
    return pack_chunks(
        tokenize_and_chunk(docs_df, vocabulary)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col(ID).cast("string")) % n_folds


def _sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)
