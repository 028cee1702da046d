"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory. All but the
last preserve the input schema and update ``n_chars`` when the text changes. Null values and extra
columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from gamegraph.llm.corpus import read_documents, stored
from gamegraph.llm.line_templates import drop_recurring_lines
from gamegraph.llm.near_duplicates import drop_near_duplicates
from gamegraph.llm.packing import pack_sequences, explode_pieces
from gamegraph.llm.quality import judge_quality
from gamegraph.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from gamegraph.llm.secret_scan import find_secrets, redact_text
from gamegraph.llm.vocabularies import tokenizer_path
from gamegraph.session import build_session, configure_shuffle_partitions
from gamegraph.sources.tables import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality filter. Null and empty texts are always dropped."""
    return judge_quality(_wrap_rows(docs)).filter("kept").select("row.*")


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines, and drop documents that become blank as a result."""
    cleaned = drop_recurring_lines(_wrap_rows(docs))
    changed = size("dropped_lines") > 0
    return _unwrap_with_new_text(
        cleaned.filter(~changed | col("text").rlike(r"\S")), changed
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's first document once."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every detected secret without dropping any rows."""
    redacted_text = redact_text(col("text"), col("secrets"))
    return _unwrap_with_new_text(
        find_secrets(_wrap_rows(docs)).withColumn("text", redacted_text),
        size("secrets") > 0,
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences; return one row per piece, with ids and position."""
    return explode_pieces(
        pack_sequences(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_template_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = stored(stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline from the command line and write the packed pieces as Parquet."""
    parser = ArgumentParser(description=__doc__, allow_abbrev=False)
    parser.add_argument(
        "--dataPath", required=True, help="folder that holds the documents"
    )
    parser.add_argument(
        "--resultPath", required=True, help="folder for the packed pieces"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        configure_shuffle_partitions(spark, [args.dataPath])
        write_table(run(spark, args.dataPath), args.resultPath)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_with_new_text(wrapped: DataFrame, changed: Column) -> DataFrame:
    """Flatten the ``row`` struct with the new ``text``, updating any ``n_chars`` where changed."""
    row = col("row").withField("text", col("text"))
    row_schema = wrapped.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )
    return wrapped.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
