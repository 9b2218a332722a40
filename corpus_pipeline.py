"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves the input columns.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.functions.names import exact_column
from centrate.llm.corpus import ID, TEXT
from centrate.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)
from centrate.llm.expressions import WORD
from centrate.llm.jobs import TOKENIZER_FILE, packing_index, read_documents
from centrate.llm.language_id import filter_known_languages, fit_language_profiles
from centrate.llm.line_dedup import remove_repeated_lines
from centrate.llm.near_dedup import find_near_duplicates
from centrate.llm.packing import assemble_sequences, tokenize_and_chunk
from centrate.llm.staging import staging
from centrate.llm.tokenization import Vocabulary
from centrate.session import get_session
from centrate.sources.tables import read_table
from centrate.storage.table import StoredTable, load_table, save_table
from centrate.storage.workspace import resolve_output_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles from the ``lang`` labels and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are classified by their text
    like any other. If no document is labelled, no profiles can be fitted and every text containing a letter is kept.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col(TEXT).rlike(r"\p{L}"))
    return filter_known_languages(docs, profiles)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    is_modified = F.col("n_removed_lines") > 0
    row = F.col("row").withField(TEXT, F.col(TEXT))
    if "n_chars" in docs.columns:
        n_chars = F.char_length(TEXT).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, n_chars).otherwise(F.col("row.n_chars"))
        )
    cleaned_df = remove_repeated_lines(_with_row_struct(docs)).where(
        ~is_modified | F.col(TEXT).rlike(WORD)
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    The threshold is 80% Jaccard similarity on five-word shingles. Texts with no words are kept.
    """
    return find_near_duplicates(_with_row_struct(docs)).where("kept").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where ``benchmark`` 13-grams cover at least 5% of the words. Texts with no words are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return remove_contaminated_documents(
        find_contamination(_with_row_struct(docs), benchmark_df)
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence. A null text is encoded as just the end-of-text token."""
    return packing_index(docs, Vocabulary.load(TOKENIZER_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resumable: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet, and return the packing index.

    The cleaned documents and the packing index are saved in the output directory as tables named after their
    stages. Each intermediate result is deleted as soon as the next one is written. A ``resumable`` run saves every
    stage's output and skips stages already completed in that directory, assuming the input has not changed.
    """
    output_root = resolve_output_folder(spark, output_dir, "packed-corpus")
    docs = read_documents(spark, sf_dir)
    persisted_stages = dict(STAGES if resumable else STAGES[-2:])
    skip_stage = resumable
    with ExitStack() as previous_stack:
        for name, stage in STAGES:
            table = StoredTable(spark, f"{output_root}/{name}")
            skip_stage = skip_stage and table.next_version() > 0
            with scratch_scope(), ExitStack() as current_stack:
                write = (
                    table.replace
                    if name in persisted_stages
                    else current_stack.enter_context(staging(spark, name))
                )
                docs = table.read() if skip_stage else write(stage(spark, docs, sf_dir))
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
    return docs


def training_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build the token ids of each packed sequence from a run's output tables; see ``assemble_sequences``."""
    docs, index_df = (
        load_table(spark, f"{output_dir}/{name}") for name, _ in STAGES[-2:]
    )
    join_keys = [ID, "piece", "length", "ids_crc32"]
    chunks_df = tokenize_and_chunk(docs, Vocabulary.load(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return assemble_sequences(
        index_df.join(
            chunks_df.select(*join_keys, "ids").dropDuplicates(join_keys), join_keys
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the token ids to the ``sequences`` table."""
    parser = ArgumentParser(
        description="Clean a text corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="the folder for the results")
    parser.add_argument(
        "--resumable",
        action="store_true",
        help="store every stage, and skip those that are stored",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    run(spark, args.data, args.output, args.resumable)
    save_table(training_sequences(spark, args.output), f"{args.output}/sequences")


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a struct of the full row, so operator outputs cannot overwrite input columns."""
    return docs.select(
        ID, TEXT, F.struct(*map(exact_column, docs.columns)).alias("row")
    )


if __name__ == "__main__":
    main()
