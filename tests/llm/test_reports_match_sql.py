"""Tests that each exact corpus report matches its reference SQL on typical and edge-case documents."""

import pytest

from centrate.llm import jobs, jobs_sql
from centrate.operators.small_data import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, edited, prose
from tests.support.compare import assert_matches_sql

SQL_BY_REPORT = {
    jobs.quality_report: jobs_sql.QUALITY_VERDICTS,
    jobs.repeated_bytes_report: jobs_sql.REPEATED_BYTES,
    jobs.contamination_report: jobs_sql.BENCHMARK_HITS,
    jobs.repeated_words_report: jobs_sql.REPEATED_WORDS,
    jobs.near_duplicate_report: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_lines_report: jobs_sql.REPEATED_LINES,
}


@pytest.fixture(scope="module")
def mixed_dir(spark, small_dir, tmp_path_factory) -> str:
    """Extend the smallest dataset with synthetic edge cases, duplicates, a shared footer and benchmark items."""
    page = prose(1, 200)
    benchmark_text = prose(2, 20)
    footer = "\n".join(prose(k, 6) for k in (3, 4, 5))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[edited(page, seed, seed) for seed in range(8)],
        *[f"{prose(10 + k, 3 * k)}\n{footer}\nPage {k}" for k in range(12)],
        *[
            page,
            benchmark_text.upper(),
            f"{benchmark_text}, two two",
            "é" * 300,
            "a\n" * 20,
        ],
    ]
    benchmark_rows = [
        (-9, benchmark_text),
        (-10, benchmark_text),
        (-10, benchmark_text),
        (-2, "Two + two?"),
        (-3, None),
        (-4, "?!"),
    ]
    extra_dfs = {
        "documents": create_corpus(spark, enumerate(texts, start=-len(texts))),
        "benchmark": create_local_dataframe(
            spark, benchmark_rows, "item_id long, text string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("mixed")
    for table, extra_df in extra_dfs.items():
        base_df = spark.read.parquet(f"{small_dir}/{table}.parquet").select(
            extra_df.columns
        )
        base_df.union(extra_df.to(base_df.schema)).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, mixed_dir, report):
    assert_matches_sql(report(spark, mixed_dir), mixed_dir, SQL_BY_REPORT[report])
