"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes near duplicates and drops documents that overlap the benchmark,
then tokenizes and packs the rest. Each stage's output is materialized as Parquet in the shared
directory, so losing an executor requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from deedstat.llm.decontamination import drop_contaminated
from deedstat.llm.near_duplicates import drop_near_duplicates
from deedstat.llm.queries import pack_corpus, read_corpus
from deedstat.llm.toxicity import fit_toxicity_model, with_labels
from deedstat.session import build_session
from deedstat.staging import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the full ``labels`` table.

    Texts are scored without truncation, null and empty texts have no terms, and duplicates get the
    same prediction. Nothing is dropped if there are no toxic training examples. This stage and the
    next two preserve all columns and return no rows for empty input.
    """
    return fit_toxicity_model(
        with_labels(docs, read_corpus(spark, sf_dir, "labels"))
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates.

    Texts are compared without truncation, and those without words form a single cluster. Ties on id
    are broken by text and then by the remaining columns.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with ``benchmark`` anywhere in their text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position.

    Only the id is kept from the input columns. Long texts are split into as many chunks as needed,
    a null or empty text yields only the EOS token, and duplicate rows are each packed.
    """
    return pack_corpus(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input returns no rows."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(
        args.output_dir, compression="zstd"
    )


if __name__ == "__main__":
    main()
